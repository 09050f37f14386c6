"""Landing line cleaning and validation on small hand-made files (invented lines)."""

import datetime as dt

from epiframe.sources import landing
from epiframe.sources.layouts import SUPPLIES

SCHEMA = "line_id bigint, source string, file_name string, line_no bigint, line string, arrived_at timestamp_ntz"
T = dt.datetime(2020, 8, 4, 6, 0)


def _lines(spark, rows):
    return spark.createDataFrame([(i + 1, s, f, n, line, T) for i, (s, f, n, line) in enumerate(rows)], SCHEMA)


def make_supply(supplier="Alfa", category="Masks", qty="10", amount="5.5", extra=0):
    fields = [supplier, "x", "x", "x", "x", category] + ["x"] * 11 + [qty, "pz", amount] + [""] * extra
    return ",".join(fields)


def test_classification_reasons(spark):
    header = "ID,SEX,TYPE,ENTRY,SYMPTOMS,DATE_DIED,INTUBED,PNEUMONIA,AGE,PREGNANCY,DIABETES,COPD,ASTHMA,X,C,O,R,T"
    patient = "ab,1,1,2020-01-01,2020-01-01,9999-99-99,2,2,40,2,2,2,2,2,2,2,2,2"
    rows = [
        ("supplies", "s/a.csv", 1, make_supply(extra=2)),            # trailing empty fields: valid
        ("supplies", "s/a.csv", 2, make_supply(qty="n/a")),           # bad number
        ("supplies", "s/a.csv", 3, make_supply(qty="123abc")),        # bad number
        ("supplies", "s/a.csv", 4, "Alfa,x,x"),                        # short
        ("supplies", "s/a.csv", 5, ""),                                # empty
        ("supplies", "s/a.csv", 6, make_supply(amount="-3") + "\r"),  # carriage return: valid
        ("supplies", "s/a.csv", 7, make_supply(supplier='"Alfa, Beta"')),  # quoted comma shifts fields
        ("patients", "p/a.csv", 1, "\ufeff" + header),                 # header with byte-order mark
        ("patients", "p/a.csv", 2, patient),
        ("patients", "p/a.csv", 3, header),                            # header repeated mid-file
        ("patients", "p/a.csv", 4, patient.replace(",40,", ",4 0,")),  # space inside a number
    ]
    out = {r.line_id: (r.outcome, r.reason) for r in landing.classify_lines(_lines(spark, rows)).collect()}
    assert out[1] == ("good", None)
    assert out[2] == ("bad", "number") and out[3] == ("bad", "number")
    assert out[4] == ("bad", "short")
    assert out[5] == ("empty", None)
    assert out[6] == ("good", None)
    assert out[7] == ("bad", "number")
    assert out[8] == ("header", None) and out[10] == ("header", None)
    assert out[9] == ("good", None)
    assert out[11] == ("bad", "number")


def test_parse_supply_lines_types_and_keeps_quotes(spark):
    rows = [("supplies", "s/a.csv", 1, make_supply(supplier='"Q"', qty="+7", amount="2.25")),
            ("supplies", "s/a.csv", 2, make_supply(qty="99999999999999999999"))]  # beyond 64 bits
    got = [tuple(r) for r in landing.parse_supply_lines(_lines(spark, rows)).collect()]
    assert got == [(1, '"Q"', "Masks", 7, 2.25)]


def test_drop_header_lines_keeps_empty_and_cleans(spark):
    rows = [("region_daily", "r/a.csv", 1, "\ufeffdata,x"), ("region_daily", "r/a.csv", 2, "a,b\r"),
            ("region_daily", "r/a.csv", 3, ""), ("region_daily", "r/a.csv", 4, "data,x"),
            ("region_daily", "r/a.csv", 5, "DATA,x")]
    got = sorted((r.line_id, r.line) for r in landing.drop_header_lines(_lines(spark, rows)).collect())
    assert got == [(2, "a,b"), (3, ""), (5, "DATA,x")]


def test_audit_counts_add_up(spark, data_root):
    from epiframe.sources.tables import read_table
    audit = landing.landing_file_audit(read_table(spark, f"{data_root}/odd", "landing_lines")).collect()
    for r in audit:
        assert r.header_lines + r.empty_lines + r.bad_lines + r.good_lines == r.total_lines
    assert SUPPLIES.min_fields == 20


def test_read_delimited_files_with_repeated_headers(spark):
    from epiframe.session import new_work_folder
    from epiframe.sources.layouts import REGION_DAILY

    # Invented bulletin lines: a header with a byte-order mark, a repeat mid-file, a short line.
    header = "data,stato,codice,ts,regione,lat,long,ric,ter,tot,iso,pos,nuovi,guariti,decessi"
    good = "2020-03-01T17:00:00,IT,1,x,North,1.0,2.0,10,2,12,30,42,8,0,1"
    text = ["\ufeff" + header, good, header, good.replace("North", "South"), "2020,IT,1", ""]
    folder = new_work_folder(spark, "delimited-test")
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(folder)
    rows, bad = landing.read_delimited(spark, folder, REGION_DAILY)
    assert sorted(r.region for r in rows.collect()) == ["North", "South"]
    assert [r.reason for r in bad.collect()] == ["short"]
    assert rows.where("hospitalized = 10").count() == 2
