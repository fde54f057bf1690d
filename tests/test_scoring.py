import pytest

from profitlens.operators import models, scoring
from profitlens.plans import modelling, stated_sql, whatif
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["parse_whatif_inputs", "whatif_linear_scoring"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whatif_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(whatif, name)(spark, data_dir)
    assert_matches(df, data_dir, stated_sql.statement(name), rel=1e-6, abs_tol=1e-7)


def test_parse_rules_on_typed_examples(spark):
    # Made-up form input for the test, with the kinds of typing seen in practice.
    texts = ["1e4", " 2 ", ".5", "+50", "4.0", "\t7\r\n", None, "", "nan", "inf", "1d", "1_000", "1,5",
             "$120", "12.5%", "１２", "١٢", "0x1A", "1e400", "1.2.3", "."]
    rows = [(i, t, "1", "0") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id long, s string, q string, d string")
    got = {r["request_id"]: r for r in scoring.parse_inputs(df, {"sales": "s", "quantity": "q", "discount": "d"}).collect()}
    valid = [got[i]["valid"] for i in range(len(texts))]
    assert valid == [True] * 6 + [False] * (len(texts) - 6)
    assert [got[i]["sales"] for i in range(6)] == [1e4, 2.0, 0.5, 50.0, 4.0, 7.0]


def test_scoring_small_model(spark):
    rows = [(1, 100.0, 1, 0.0, 23.0), (2, 200.0, 2, 0.1, 31.0), (3, 300.0, 1, 0.2, 43.0),
            (4, 400.0, 4, 0.0, 77.0), (5, 500.0, 3, 0.3, 69.0), (6, 600.0, 5, 0.1, 105.0)]
    train = spark.createDataFrame(rows, "row_id long, sales double, quantity int, discount double, profit double")
    model = models.fit_linear(train, ["sales", "quantity", "discount"], "profit")
    reqs = spark.createDataFrame(
        [(1, "100", "1", "0"), (2, "1e4", "  2 ", "0.1"), (3, "10", "1", "0.8"), (4, "1,5", "1", "0"),
         (5, "", "1", "0"), (6, "nan", "1", "0"), (7, "1d", "1", "0")],
        "request_id long, s string, q string, d string",
    )
    parsed = scoring.parse_inputs(reqs, {"sales": "s", "quantity": "q", "discount": "d"})
    out = {r["request_id"]: r for r in scoring.score(model, parsed).collect()}
    assert [out[i]["display"] for i in (1, 2, 3)] == ["$23.00", "$1,991.00", "$-75.00"]
    for i in (4, 5, 6, 7):
        assert out[i]["prediction"] is None and out[i]["display"] is None and out[i]["error"] == "invalid input"


def test_forest_scores_within_training_range(spark, small_dir):
    out = whatif.whatif_forest_prediction(spark, small_dir).collect()
    stats = modelling.exact_split_lines(spark, small_dir).where("split = 'train'").agg({"profit": "min"}).first()[0]
    top = modelling.exact_split_lines(spark, small_dir).where("split = 'train'").agg({"profit": "max"}).first()[0]
    parsed = {r["request_id"]: r["valid"] for r in whatif.parse_whatif_inputs(spark, small_dir).collect()}
    assert len(out) == len(parsed)
    for r in out:
        if parsed[r["request_id"]]:
            assert stats <= r["prediction"] <= top and r["display"].startswith("$") and r["error"] is None
        else:
            assert r["prediction"] is None and r["error"] == "invalid input"
