"""Lines split with quotes, against a plain reading character by character."""

import random

from pyspark.sql import functions as F

from epiframe.plans.quarantine import quarantine_recovery_job, quoted_fields
from epiframe.session import new_work_folder
from epiframe.sources.landing import clean_text, quarantine_bad_lines
from epiframe.sources.tables import LANDING_LINES, read_table


def plain_fields(line):
    fields, at = [], 0
    while True:
        if line[at:at + 1] == '"':
            text, at = "", at + 1
            while line[at:at + 1] != '"' or line[at:at + 2] == '""':
                if at >= len(line):
                    return None
                text, at = text + line[at], at + (2 if line[at] == '"' else 1)
            at += 1
            if at < len(line) and line[at] != ",":
                return None
        else:
            end = line.find(",", at)
            text, at = line[at:end if end >= 0 else len(line)], end if end >= 0 else len(line)
        fields.append(text)
        if at >= len(line):
            return fields
        at += 1


def test_quoted_fields_of_odd_lines(spark):
    draw = random.Random(2)
    lines = ["", ",", '"', '""', '"",', '","', '"a""b",c', 'a"b,"c,d"', '"a" ,b', '"a"b"', ' "a,b"', "a,b\r", '"' + '""' * 2000 + '",x', '"' + "x," * 5000 + '"']
    lines += ["".join(draw.choices('",ab\n ', k=draw.randint(0, 12))) for _ in range(800)]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", quoted_fields(F.col("line")).alias("fields")).collect()
    assert [(r.line, r.fields) for r in found] == [(line, plain_fields(line)) for line in lines]


def test_each_bad_line_is_recovered_or_stays(spark, data_root):
    lines, out = read_table(spark, f"{data_root}/odd", LANDING_LINES), new_work_folder(spark, "recovery-test")
    recovered = {r.line_id: r for r in quarantine_recovery_job(lines, out).collect()}
    stays = {r.line_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    bad = {r.line_id: r for r in quarantine_bad_lines(lines).withColumn("clean", clean_text(F.col("line"))).collect()}
    assert recovered and not recovered.keys() & stays.keys() and recovered.keys() | stays.keys() == bad.keys()
    assert all(reason == bad[i].reason for i, reason in stays.items())
    for i, r in recovered.items():
        assert '"' in bad[i].line and r.fields == plain_fields(bad[i].clean)
    supplies = spark.read.parquet(f"{out}/valid/supplies")
    assert supplies.where(F.col("line_id").isin(*recovered)).count() == sum(r.source == "supplies" for r in recovered.values())
    assert supplies.select("line_id").distinct().count() == supplies.count()
