"""Tests for the volume of data that jobs broadcast, shuffle and write. All rows are synthetic."""

import pytest
from pyspark.sql.functions import count, expr, lit

from billrelay.defaults import INSTITUTION
from billrelay.operators.intervals import IntervalJoinSpec, interval_join
from billrelay.operators.key_sets import KeySet, KeyColumn, extract_keys
from billrelay.operators.sieve import BlockedBloomFilter, bloom_key_expr
from billrelay.plans.exchange import make_bill_record_reader
from billrelay.reports.tallies import with_counts_and_totals
from billrelay.runtime import materialize
from billrelay.sources.stores import ExchangeStore, StagingStore
from tests.support import bag, counted_rows, get_physical_plan


@pytest.mark.parametrize("kinds", ["a", "ab"])
def test_large_key_set_is_not_broadcast_despite_small_file_size(spark, kinds):
    spark = spark.newSession()
    key_columns = [KeyColumn(kind, "id") for kind in kinds]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    keys = KeySet(extract_keys(materialize(spark.range(0, 200_000, 2)), *key_columns))
    count_df = keys.rows_of(spark.range(300_000), *key_columns).agg(count("*"))
    assert count_df.collect()[0][0] == 100_000 and "SortMergeJoin" in get_physical_plan(
        count_df
    )


def fee_rows(spark, store, num_rows: int, bills: int = 100):
    """Build fee rows in the store's schema, with high-entropy IDs like those in production."""
    layout = store.layouts["fee"]
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id", "'2025-03-01' AS bill_day", "string(NULL) AS fault"
    )
    bill_keys = dict.fromkeys(
        ("setl_bill_id", "bill_mdtrt_info_id"), expr(f"string(id % {bills})")
    )
    values = {
        layout.key: "left(sha2(string(id), 256), 26)",
        "detitem_fee_sumamt": "1",
        **bill_keys,
    }
    return layout.conform(
        df, dict.fromkeys(layout.columns) | values, keep=("bill_day", "fault")
    )


def test_exchange_store_append_does_not_shuffle(spark, tmp_path):
    exchange = ExchangeStore.create(spark, f"{tmp_path}/exchange").of(INSTITUTION)
    with counted_rows(spark, tmp_path / "events") as metrics:
        exchange.append("fee", fee_rows(spark, exchange, 5_000))
    assert metrics["shuffled"] == 0 and exchange.read("fee").count() == 5_000


def test_bloom_filter_is_packed_into_few_rows_for_broadcast(spark):
    assert (
        BlockedBloomFilter.of(
            spark.range(100_000).selectExpr(bloom_key_expr("key", "id"))
        ).words.count()
        < 500
    )


def test_record_reader_avoids_semi_join_for_many_bills(spark):
    id_exprs = ("sha1(string(id)) AS setl_bill_id", "string(id) AS bill_mdtrt_info_id")
    fees = spark.range(200_000).selectExpr("id", *id_exprs)
    filtered_df = make_bill_record_reader(
        spark.range(100_000).selectExpr(*id_exprs), lambda table: fees
    )("fee")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert (
        true_positives == 100_000
        and false_positives < 1_000
        and "LeftSemi" not in get_physical_plan(filtered_df)
    )


def test_delivered_row_is_smaller_on_disk_than_its_id_string(spark, tmp_path):
    exchange = ExchangeStore.create(spark, str(tmp_path)).of(INSTITUTION)
    exchange.append("fee", fee_rows(spark, exchange, 50_000))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000 * 20
    )


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, to mimic production-sized tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_replaced_fees_are_aggregated_without_shuffling_every_row(shuffling, tmp_path):
    staging = StagingStore.create(shuffling, f"{tmp_path}/staging")
    bill_exprs = (
        "string(id) AS setl_bill_id",
        "string(id) AS bill_mdtrt_info_id",
        "'2025-03-01' AS bill_day",
    )
    bills = shuffling.range(3).selectExpr(*bill_exprs)
    staging.append("fee", fee_rows(shuffling, staging, 10_000, bills=2))
    staging.withdraw(bills.filter("setl_bill_id = '0'"))
    staging.append("fee", fee_rows(shuffling, staging, 7, bills=1))
    staging.append(
        "fee",
        fee_rows(shuffling, staging, 3, bills=3).withColumn("fault", lit("bad_price")),
    )
    with counted_rows(shuffling, tmp_path / "events") as metrics:
        totals = bag(
            with_counts_and_totals(bills, staging, ["fee"]),
            "setl_bill_id",
            "fee_rows",
            "fee_total",
        )
    assert (
        sorted(totals.elements()) == [("0", 7, 7), ("1", 5_000, 5_000), ("2", 0, 0)]
        and metrics["shuffled"] < 100
    )


def test_lookup_reads_only_keys_of_requested_kind(spark, tmp_path):
    lookup_key = KeyColumn("own", "id")
    other_key = KeyColumn("other", "id")
    small, shared, large = (
        materialize(spark.range(*bounds)) for bounds in ((0, 10), (10, 15), (0, 50_000))
    )
    keys = KeySet(
        extract_keys(small, lookup_key),
        extract_keys(large, other_key),
        extract_keys(shared, other_key, lookup_key),
    )
    with counted_rows(spark, tmp_path / "events") as metrics:
        assert keys.rows_of(spark.range(100), lookup_key).count() == 15
    assert metrics["read"] < 1_000


def test_computing_key_ranges_shuffles_only_key_buckets(spark, tmp_path):
    key_column = KeyColumn("number", "id")
    with counted_rows(spark, tmp_path / "events") as metrics:
        keys = KeySet(extract_keys(spark.range(0, 200_000, 1, 4), key_column))
    assert (
        keys.count("number")
        == spark.range(-10, 300_000).filter(keys.near(key_column)).count()
        == 200_000
    )
    assert metrics["shuffled"] < 5_000


def test_interval_join_filters_unmatched_keys_before_shuffle(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr("billrelay.operators.intervals.MAX_BROADCAST_DAYS", 0)
    facts = shuffling.range(50_000).selectExpr("id", "'20250302' AS time")
    join_spec = IntervalJoinSpec("id", "time")
    periods = shuffling.range(100).selectExpr(
        "id", "'20250301' AS period_start", "'20250303' AS period_end"
    )
    with counted_rows(shuffling, tmp_path / "events") as metrics:
        assert interval_join(facts, periods, join_spec).count() == 100
    assert (
        metrics["shuffled"] < 2_000
        and interval_join(facts, periods, join_spec, "left_anti").count() == 49_900
    )
