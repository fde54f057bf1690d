"""Feature and target choice, checked against the schema before any job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class RoleError(ValueError):
    """A feature or target choice that cannot be trained on."""


def check_roles(df: DataFrame, features: Sequence[str], target: str) -> None:
    """Reject an empty choice, unknown or text columns, repeats and a target among the features."""
    if not features:
        raise RoleError("choose at least one feature")
    if not target:
        raise RoleError("choose a target")
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in [*features, target]:
        if name not in fields:
            raise RoleError(f"unknown column {name!r}")
        if not isinstance(fields[name], T.NumericType):
            raise RoleError(f"column {name!r} is not numeric")
    if len(set(features)) < len(features):
        raise RoleError("a feature is chosen twice")
    if target in features:
        raise RoleError(f"the target {target!r} is also a feature")


def select_roles(df: DataFrame, features: Sequence[str], target: str, key: str | None = None) -> DataFrame:
    """The key, the features in the chosen order and the target, after checking them."""
    check_roles(df, features, target)
    cols = ([key] if key else []) + list(features) + [target]
    return df.select(*[f"`{c}`" for c in cols])
