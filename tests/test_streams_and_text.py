"""Stream replays against batch results, and the result-text round trip."""

from pyspark.sql import functions as F

from epiframe.reports import jobs
from epiframe.sources.text_results import keyed_lines, parse_result_lines, tuple_lines


def test_text_round_trip_with_awkward_keys(spark):
    # Invented keys containing the separators of both formats.
    df = spark.createDataFrame([("A/B,C", "2020-03-01", 5, 1.5, 3.4e7)],
                               "k string, d string, n bigint, x double, y double")
    lines = keyed_lines(df, "k", ["d", "n"]).unionByName(tuple_lines(df, "k", ["x", "y"])).unionByName(
        tuple_lines(df, "k", ["x"]))
    got = sorted((r.kind, r.key, tuple(r["values"])) for r in parse_result_lines(lines).collect())
    assert got == [("keyed", "A/B,C", ("2020-03-01", "5")), ("tuple", "A/B,C", ("1.5",)),
                   ("tuple", "A/B,C", ("1.5", "3.4E7"))]


def test_region_text_format(spark, data_root):
    lines = [r.line for r in jobs.region_averages_text(spark, f"{data_root}/sf0.01").collect()]
    assert len(lines) == 21
    assert all(line.startswith("(") and line.endswith("])") and ",[" in line for line in lines)


def test_current_state_of_many_updates(spark):
    """Made-up updates in any order, one of them repeated as after a failure, against a plain dictionary."""
    import random

    from epiframe.session import new_work_folder
    from epiframe.sources.current_state import CurrentState

    draw, want = random.Random(3), {}
    state = CurrentState(spark, new_work_folder(spark, "state-test"), ["k"], "at", buckets=5)
    assert state.rows() is None
    for version in range(6):
        rows = [(draw.choice([None, *range(20)]), draw.randint(0, 9), draw.choice([None, "a", "b"])) for _ in range(draw.choice([0, 3, 30]) if version else 12)]
        for k, at, v in rows:
            want[k] = max(want.get(k, (-1, False, "")), (at, v is not None, v or ""))
        for _ in range(1 + version % 2):
            state.merge(spark.createDataFrame(rows, "k int, at int, v string"), version)
        assert {r.k: (r.at, r.v is not None, r.v or "") for r in state.rows().collect()} == want


def _in_shuffled_files(spark, rows, run, files=4):
    """Feed a table as files in no order, one file per micro-batch, with a restart midway."""
    from epiframe.session import new_work_folder

    out = new_work_folder(spark, "shuffled-test")
    for part in range(files):
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(files)) == part).coalesce(1).write.mode("append").parquet(f"{out}/feed")
        if part in (1, files - 1):
            run(spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{out}/feed"), out)
    return out


def _same_rows(left, right, keys, value):
    left, right = ({tuple(r[k] for k in keys): r[value] for r in df.collect()} for df in (left, right))
    assert left.keys() == right.keys() and left
    assert all((a is None) == (right[k] is None) and (a is None or abs(a - right[k]) <= 1e-9 * max(1, abs(a))) for k, a in left.items())


def _made_up_samples(spark):
    """Made-up samples, some without country or percentage, some twice, most around the turn of an hour."""
    import datetime as dt
    import random

    draw, turn = random.Random(5), dt.datetime(2020, 8, 4, 12, 0)
    rows = [(draw.choice(["A", "", None]), draw.choice([None, 1.5, 40.0]), turn + dt.timedelta(seconds=draw.choice([draw.randint(-45, 45), draw.uniform(-9000, 9000)])))
            for _ in range(300)]
    return spark.createDataFrame(rows + rows[:40], "country string, percentage double, arrived_at timestamp_ntz")


def test_numbers_and_names_survive_text(spark):
    import math
    import random

    from epiframe.functions.expressions import plain_decimal_text

    draw = random.Random(7)
    values = [0.0, 1e21, -2.5e-9, 0.0049920127795527154, 3.4e7, 5e-324, 1.7976931348623157e308]
    values += [draw.uniform(-1, 1) * 10.0 ** draw.randint(-30, 30) for _ in range(300)]
    # Invented names that hold the separators of the text formats.
    rows = [("".join(draw.choice("ab/,() ") for _ in range(6)), "x/" * (i % 3) + "y", v, None if i % 4 else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, s string, v double, w double")
    for r in df.select("v", plain_decimal_text(F.col("v")).alias("t")).collect():
        assert "E" not in r.t and math.isclose(float(r.t), r.v, rel_tol=0, abs_tol=0), r
    back = parse_result_lines(keyed_lines(df, "k", ["s", "v"])).collect()
    assert sorted((r.key, r["values"][0], float(r["values"][1])) for r in back) == sorted((k, s, v) for k, s, v, _ in rows)
    listed = parse_result_lines(tuple_lines(df, "k", ["w", "v"])).collect()
    assert sorted((r.key, float(r["values"][0] or "inf"), float(r["values"][1])) for r in listed) == sorted(
        (k, math.inf if w is None else w, v) for k, _, v, w in rows)
