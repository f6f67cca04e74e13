"""Parsing delivered CSV lines: binding by position, NULLs, padding, rejects and failed files."""

import os
import tempfile

from quarry.sources.feeds import feed_name, parse_feed_lines, read_landed_lines
from quarry.sources.schemas import feed_of_file

# Made-up file contents for the test: CRLF endings, an upper-case header, empty
# fields, padded text, a damaged id, a missing field and a quoted comma.
LOCATION_LINES = ["CID,CNTRY\r", "AW-0001, usa \r", "AW-0002,\r", "\r", "AW-0003,\"Bonn, DE\"\r",
                  "AW-0004,Germany,extra\r", "AW-0005," + "x" * 51 + "\r"]
CUSTOMER_LINES = ["cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date",
                  " 12 ,AW12, Ann ,Lee,S,F,2024-01-31", "1x3,AW13,Bo,Kim,M,M,2024-02-01",
                  "14,AW14,Cy,Roe,M,M,2024-02-30", "15,AW15,Di,Fox,S,F,"]


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_feed_names(spark):
    assert feed_of_file("source_erp/CUST_AZ12_0003.csv") == "erp_cust_az12"
    df = spark.createDataFrame([("source_crm/sales_details_0001.csv",), ("x/source_erp/LOC_A101_0000.csv",)], "f string")
    assert [r.n for r in df.select(feed_name("f").alias("n")).collect()] == ["crm_sales_details", "erp_loc_a101"]


def test_positions_nulls_padding_and_reasons(spark):
    parsed = parse_feed_lines(_lines(spark, {"source_erp/LOC_A101_0000.csv": LOCATION_LINES,
                                        "source_crm/cust_info_0000.csv": CUSTOMER_LINES}))
    locations = sorted(tuple(r) for r in parsed.accepted("erp_loc_a101").collect())
    assert locations == [("AW-0001", " usa "), ("AW-0002", None)]
    customers = parsed.accepted("crm_cust_info").collect()
    assert [(r.cst_id, r.cst_firstname, r.cst_create_date) for r in sorted(customers)] == \
        [(12, " Ann ", __import__("datetime").date(2024, 1, 31)), (15, "Di", None)]
    reasons = sorted((r.file_name.split("/")[0], r.line_no, r.reason) for r in parsed.rejects().collect())
    assert reasons == [("source_crm", 3, "bad_value"), ("source_crm", 4, "bad_value"),
                       ("source_erp", 5, "field_count"), ("source_erp", 6, "field_count"),
                       ("source_erp", 7, "too_long")]
    report = {r.file_name: (r.rows_loaded, r.rows_rejected, r.status) for r in parsed.file_stats().collect()}
    assert report == {"source_erp/LOC_A101_0000.csv": (2, 3, "ok"), "source_crm/cust_info_0000.csv": (2, 2, "ok")}


def test_file_with_too_many_rejects_loads_nothing(spark):
    bad = ["CID,CNTRY"] + [f"AW{i},DE,extra" for i in range(11)] + ["AW99,DE"]
    parsed = parse_feed_lines(_lines(spark, {"source_erp/LOC_A101_0001.csv": bad,
                                        "source_erp/LOC_A101_0002.csv": ["CID,CNTRY", "AW1,DE"]}))
    report = {r.file_name: (r.rows_loaded, r.rows_rejected, r.status) for r in parsed.file_stats().collect()}
    assert report["source_erp/LOC_A101_0001.csv"] == (0, 11, "failed")
    assert [r.cid for r in parsed.accepted("erp_loc_a101").collect()] == ["AW1"]
    assert parsed.rejects().count() == 11


def test_header_only_file_is_reported(spark):
    parsed = parse_feed_lines(_lines(spark, {"source_erp/PX_CAT_G1V2_0000.csv": ["id,cat,subcat,maintenance", ""]}))
    assert [tuple(r) for r in parsed.file_stats().collect()] == \
        [("source_erp/PX_CAT_G1V2_0000.csv", "erp_px_cat_g1v2", 0, 0, "ok")]


def test_landed_files_are_numbered_like_the_lines_table(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "source_erp"))
    with open(os.path.join(root, "source_erp", "LOC_A101_0000.csv"), "w", newline="") as f:
        f.write("\n".join(LOCATION_LINES))  # no final line end
    got = sorted((r.file_name, r.line_no, r.line) for r in read_landed_lines(spark, root).collect())
    assert got == [("source_erp/LOC_A101_0000.csv", i + 1, text.rstrip("\r"))
                   for i, text in enumerate(LOCATION_LINES)]


def test_conform_refuses_long_text(spark):
    import pytest
    from pyspark.sql import types as T

    from quarry.sources.schemas import conform_to_schema
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    ok = spark.createDataFrame([(1, "a" * 50)], "id int, name string")
    assert conform_to_schema(ok, schema).schema == schema
    too_long = spark.createDataFrame([(1, "ä" * 51)], "id int, name string")
    with pytest.raises(Exception):
        conform_to_schema(too_long, schema).collect()


def test_bulk_load_from_a_landing_folder(spark):
    from quarry.sources.feeds import bulk_load
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "source_erp"))
    with open(os.path.join(root, "source_erp", "LOC_A101_0000.csv"), "w", newline="") as f:
        f.write("\n".join(LOCATION_LINES) + "\n")
    loaded = bulk_load(spark, root)
    assert sorted(tuple(r) for r in loaded.accepted("erp_loc_a101").collect()) == [("AW-0001", " usa "), ("AW-0002", None)]
    assert loaded.rejects().count() == 3
