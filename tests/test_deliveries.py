from shelfcast.operators.deliveries import infer_column_types, build_landing_report
from shelfcast.plans.ingest import QUARANTINE, RAW_LINES, ingest_files
from tests.helpers import assert_same_rows, make_df, noon

HEADER = "Date,ship-state,SKU,Qty"
# Synthetic files covering each way a delivery can be malformed.
MESSY_CSV = "\r\n".join(
    [
        '\ufeff"Qty",Note,SKU,Date,ship-state',
        '2,"said ""hi"", left", cap ,1/2/2024,"a,b"',
        "",
        ',,"",,',
        '1,5" nail,cap,1/2/2024,north',
        '1,"open,cap,1/2/2024,north',
        '1,"closed"early,cap,1/2/2024,north',
        "1,too,many,fields,in,here",
        "1,cut",
    ]
)
DELIVERIES = [
    (1, "messy.csv", noon(0), MESSY_CSV),
    (2, "null.csv", noon(0), None),
    (3, "empty.csv", noon(0), ""),
    (4, "no_qty.csv", noon(0), "Date,ship-state,SKU,qty\n1,2,3,4"),
    (5, "twice.csv", noon(0), f"{HEADER},SKU\n1,2,3,4,5"),
    (6, "again.csv", noon(1), f"{HEADER}\n2024-01-01,north,cap,1"),
    (7, "again.csv", noon(1), HEADER),
]


def read_raw_lines(output):
    return output.read(RAW_LINES).drop("arrived_at", "file_id")


def test_malformed_files_and_lines_are_quarantined_with_reason(spark, location):
    output = ingest_files(make_df(spark, DELIVERIES, "demand_files"), location)
    accepted_lines = [
        ("messy.csv", 2, "1/2/2024", "a,b", " cap ", "2"),
        ("messy.csv", 4, None, None, None, None),
    ]
    assert_same_rows(read_raw_lines(output), accepted_lines)
    rejected_lines = [(1, 5, "bad_quotes"), (1, 6, "bad_quotes"), (1, 7, "bad_quotes")]
    rejected_lines += [(1, 8, "wrong_field_count"), (1, 9, "wrong_field_count")]
    rejected_files = [
        (2, None, "no_content"),
        (3, None, "no_content"),
        (4, None, "bad_header"),
        (5, None, "bad_header"),
    ]
    assert_same_rows(
        output.read(QUARANTINE).select("file_id", "line_no", "reason"),
        rejected_lines + rejected_files,
    )


def test_landing_report_includes_every_delivery(spark):
    expected = [
        (1, "loaded", 2, 5),
        (2, "no_content", 0, 0),
        (3, "no_content", 0, 0),
        (4, "bad_header", 0, 0),
    ]
    expected += [(5, "bad_header", 0, 0), (6, "superseded", 0, 0), (7, "loaded", 0, 0)]
    assert_same_rows(
        build_landing_report(make_df(spark, DELIVERIES, "demand_files")).drop(
            "file_name"
        ),
        expected,
    )


def test_only_newer_delivery_replaces_loaded_file(spark, location, either_size):
    first_batch = [
        (1, "a.csv", noon(1), f"{HEADER}\nd,s,old,1\nd,s,old,2"),
        (2, "b.csv", noon(1), f"{HEADER}\nd,s,kept,1"),
    ]
    first_batch += [(3, "c.csv", noon(1), f"{HEADER}\nd,s,withdrawn,1")]
    second_batch = [
        (4, "a.csv", noon(5), f"{HEADER}\nd,s,new,3"),
        (5, "b.csv", noon(0), f"{HEADER}\nd,s,stale,1"),
    ]
    second_batch += [(6, "c.csv", noon(2), None)]
    ingest_files(make_df(spark, first_batch, "demand_files"), location)
    output = ingest_files(
        make_df(spark, first_batch + second_batch, "demand_files"), location
    )
    assert_same_rows(
        read_raw_lines(output),
        [("a.csv", 2, "d", "s", "new", "3"), ("b.csv", 2, "d", "s", "kept", "1")],
    )


def test_long_quoted_field_is_not_truncated(spark, location):
    sku = 'a"' * 200_000
    content = f'{HEADER}\nd,s,"{sku.replace('"', '""')}",1'
    output = ingest_files(
        make_df(spark, [(1, "long.csv", noon(0), content)], "demand_files"), location
    )
    assert read_raw_lines(output).first().sku == sku


def test_type_inference_picks_first_type_matching_all_values(spark):
    lines = [
        f"{HEADER},Mixed,Huge,None",
        '2024-1-5,7, 1,"1",2024-01-05,1234567890123456789,',
        ",-8,2,.5,3,1,",
    ]
    types_df = infer_column_types(
        make_df(spark, [(1, "a.csv", noon(0), "\n".join(lines))], "demand_files")
    )
    expected = [
        ("Date", "date", 1),
        ("ship-state", "bigint", 2),
        ("SKU", "string", 2),
        ("Qty", "double", 2),
    ]
    expected += [("Mixed", "string", 2), ("Huge", "double", 2), ("None", "string", 0)]
    assert_same_rows(types_df.drop("file_id", "position"), expected)
