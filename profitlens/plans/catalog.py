"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from profitlens.plans import distribution, modelling, profiling, sales, streams, training, uploads, whatif

_MODULES = (profiling, distribution, sales, modelling, uploads, whatif, training, streams)
_HELPERS = {"measure_lines", "clean_lines", "hash_split_lines", "exact_split_lines", "cleaned_table",
            "load_exports", "parsed_requests", "modelling_base", "validate", "run_request",
            "linear_model", "forest_with_split"}


def jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                if name not in _HELPERS and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return dict(sorted(out.items()))
