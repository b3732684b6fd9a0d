"""File pruning scans only the files that may contain the lookup keys, without missing any rows."""

from datetime import date

from pyspark.sql.functions import col

from billrelay.jobs.fetch import fetch_sources, store_extracts
from billrelay.operators import file_ranges
from billrelay.operators.key_sets import KeySet, KeyColumn, extract_keys
from billrelay.parameters import DayWindow
from billrelay.sources.extracts import Extracts, table_path, write_extract
from billrelay.sources.hospital_layouts import HOSPITAL_LAYOUTS
from tests.support import bag, collect_row_multisets

RECEIPT = KeyColumn("receipt", "sjh")
NUMBER = KeyColumn("invoice", "xh")
DAY = DayWindow(date(2025, 6, 30), date(2025, 6, 30))


def session_with_rows_per_file(spark, max_rows: int):
    """Return a session that writes at most `max_rows` rows per file and reads each file in a separate task."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxRecordsPerFile", max_rows)
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    return spark


def invoices(spark, start: int, stop: int):
    """Build synthetic invoices whose padded receipt IDs decrease as the invoice numbers increase."""
    df = spark.range(start, stop, 1, 1).selectExpr(
        "id AS xh", "format_string('S%04d ', 9999 - id) AS sjh"
    )
    return df.unionByName(
        HOSPITAL_LAYOUTS["invoices"].empty(spark), allowMissingColumns=True
    )


def lookup_invoices(
    extracts: Extracts, key_column: KeyColumn, numbers: list[int]
) -> tuple[list[int], int]:
    """Look up the given invoices by `key_column` and return the matched invoice numbers and scanned file count."""
    keys = KeySet(
        extract_keys(
            invoices(extracts.spark, 0, 9999).filter(col("xh").isin(numbers)),
            key_column,
        )
    )
    file_counts = []

    def filter_scan(scan):
        file_counts.append(scan.rdd.getNumPartitions())
        return keys.rows_of(scan, key_column)

    matched_df = extracts.some(
        "invoices",
        filter_scan,
        second_order=key_column is NUMBER,
        files=keys.near_files(key_column),
    )
    return sorted(xh for (xh,) in bag(matched_df, "xh").elements()), file_counts[0]


def test_lookup_scans_only_matching_and_unindexed_files(spark, tmp_path):
    spark = session_with_rows_per_file(spark, 50)
    directory = str(tmp_path)
    write_extract(invoices(spark, 0, 1700), directory, "invoices")
    for key_column in (RECEIPT, NUMBER):
        assert lookup_invoices(
            Extracts(spark, directory), key_column, [49, 50, 1699, 5000]
        ) == ([49, 50, 1699], 3)

    invoices(spark, 5000, 5001).write.mode("append").parquet(
        table_path(directory, "invoices")
    )
    for key_column in (RECEIPT, NUMBER):
        assert lookup_invoices(Extracts(spark, directory), key_column, [0, 5000]) == (
            [0, 5000],
            2,
        )

    # Simulate an interrupted index write by removing its _SUCCESS marker.
    next(tmp_path.glob("invoices.parquet/_file_ranges/*/_SUCCESS")).unlink()
    assert lookup_invoices(Extracts(spark, directory), RECEIPT, [0, 5000]) == (
        [0, 5000],
        35,
    )


def test_file_pruning_fetches_same_daily_sources_from_fewer_files(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_ranges, "FEW_FILES", 1)
    original = Extracts(
        session_with_rows_per_file(spark, 150), str(data_dir / "sf0.01")
    )
    file_counts = []
    stored = store_extracts(original, f"{tmp_path}/stored")

    def in_files_spy(scan, path, file_filter):
        pruned_df = file_ranges.in_files(scan, path, file_filter)
        if file_filter is not None:
            file_counts.append(
                (pruned_df.rdd.getNumPartitions(), len(scan.inputFiles()))
            )
        return pruned_df

    def fetch_rows(extracts, name):
        fetched = fetch_sources(extracts, DAY, f"{tmp_path}/{name}")
        return collect_row_multisets(
            {
                table: fetched[table]
                for table in HOSPITAL_LAYOUTS
                if table != "code_lists"
            }
        )

    expected = fetch_rows(Extracts(spark, original.folder), "expected")
    monkeypatch.setattr("billrelay.sources.extracts.in_files", in_files_spy)
    assert (
        fetch_rows(stored, "found") == expected
        and expected["inpatient_fees"]
        and expected["outpatient_lines"]
    )
    scanned_files, total_files = map(sum, zip(*file_counts))
    assert scanned_files < total_files / 3
