"""Ingestion jobs: incremental loads, schema drift, rescued data, lineage and the initial snapshot."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit
from pyspark.sql.types import StructType

from ledgerfold.banking import arrivals, schemas, screening
from ledgerfold.banking.feeds import CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from ledgerfold.banking.run import BankingRun
from ledgerfold.operators import records
from ledgerfold.operators.combine import union_with_labels
from ledgerfold.plans.extract import (
    APRIL,
    MARCH,
    RUN_CLOCK,
    SNAPSHOT_TIME,
    Extract,
    run_per_feed,
    create_scratch_append_table,
    create_scratch_settings,
    create_scratch_snapshot_table,
)
from ledgerfold.scratch import new_scratch_path
from ledgerfold.sources.landing import read_lines, stream_lines
from ledgerfold.sources.snapshot import ExportedSource, land_tables
from ledgerfold.streaming import writers
from ledgerfold.streaming.flows import FlowRunner


def ingest_json_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files incrementally over three runs and report which run loaded each file.

    No new files arrive before the second run, so it is a no-op.
    """
    table = create_scratch_append_table(spark, "transaction_bronze_raw")
    runner = FlowRunner(new_scratch_path(spark, "progress"))
    table.declare(TRANSACTIONS.raw_schema.add("_run_no", "integer"))
    with Extract(spark, data_dir).replay_files(
        [TRANSACTIONS], [MARCH, MARCH]
    ) as replay:
        for run_no in replay:
            audit_columns = {"_load_timestamp": lit(RUN_CLOCK), "_run_no": lit(run_no)}
            write_batch = partial(writers.append_json, table, stamps=audit_columns)
            runner.start(
                stream_lines(spark, replay.folders[TRANSACTIONS.name]),
                table,
                write_batch,
            ).wait()
    return (
        table.read()
        .groupBy(expr("_file_name AS file_name"), expr("_run_no AS run_no"))
        .agg(expr("count(*) AS row_count"), expr("sum(amount) AS total_amount"))
    )


def ingest_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the customer feed's schema from its files and create a raw table with that schema.

    Returns one row per field. Used to onboard a feed with no declared schema; inference scans every line.
    """
    with Extract(spark, data_dir).replay_files([CUSTOMERS]) as replay:
        replay.release()
        lines_df = read_lines(spark, replay.folders[CUSTOMERS.name])
        field_types_df = create_scratch_snapshot_table(spark, "field_types").replace(
            records.infer_types(lines_df)
        )
    inferred_types = dict(
        field_types_df.select("field_name", "inferred_type").collect()
    )
    create_scratch_append_table(spark, "customer_bronze_raw").declare(
        records.evolve_schema(StructType(), inferred_types)
    )
    return field_types_df


def ingest_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed in two runs and report populated and empty row counts for each new raw table column.

    Shows which fields the source has added since the schema was declared. New columns never rewrite existing rows.
    """

    def ingest_and_profile_new_columns(feed: Feed) -> DataFrame:
        first_run_by_field: dict[str, int] = {}
        with Extract(spark, data_dir).replay_files([feed], [APRIL]) as replay:
            settings = create_scratch_settings(spark, sources=replay.folders)
            for run_no in replay:
                run = BankingRun(spark, settings)
                run.flows[feed].ingest().wait()
                table = run.tables.raw(feed)
                added_fields = [
                    field
                    for field in table.schema
                    if field.name not in feed.raw_schema.names
                ]
                first_run_by_field = {
                    records.get_json_field_name(field): run_no for field in added_fields
                } | first_run_by_field
        first_run_map = create_map(
            *(lit(part) for entry in first_run_by_field.items() for part in entry)
        ).cast("map<string,int>")
        return records.count_populated_fields(table.read(), added_fields).select(
            "column_name",
            first_run_map[col("column_name")].alias("added_in_run"),
            "filled_rows",
            "empty_rows",
        )

    return run_per_feed(spark, ingest_and_profile_new_columns)


def ingest_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds with fixed schemas and summarize the rescued data by field and reason.

    The counts and first arrival times show which issues to report upstream and when they started.
    """

    def summarize_rescued_data(feed: Feed) -> DataFrame:
        lines_df = (
            Extract(spark, data_dir)
            .archive(feed)
            .withColumnRenamed("body", records.LINE_COLUMN)
        )
        parsed_df = create_scratch_snapshot_table(
            spark, f"{feed.entity}_frozen"
        ).replace(records.parse(lines_df, feed.change_schema))
        return (
            records.get_rescue_reasons(parsed_df, feed.change_schema)
            .groupBy("reason", "field_name")
            .agg(
                expr("count(*) AS line_count"),
                expr("count(DISTINCT file_name) AS file_count"),
                expr("min(arrived_at) AS first_arrived_at"),
            )
        )

    return run_per_feed(spark, summarize_rescued_data)


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents, time range and late-arriving records of each ingested file.

    Returns one row per feed and file, so a suspicious value can be traced to its source. Late means over 48 hours.
    """
    extract = Extract(spark, data_dir)
    return union_with_labels(
        "feed",
        {feed.name: arrivals.summarize_file_loads(extract.raw(feed)) for feed in FEEDS},
    )


def ingest_source_snapshot(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Write the source tables as JSON insert records, one folder per feed, and read them back.

    The change log only covers changes made after CDC was enabled; the snapshot provides the initial state.
    """
    source = ExportedSource(Extract(spark, data_dir).path("source_{table}"))
    landing_paths = {feed.name: new_scratch_path(spark, feed.name) for feed in feeds}
    landed_dfs = land_tables(spark, source, landing_paths, SNAPSHOT_TIME)
    insert_dfs = {
        feed.name: landed_dfs[feed.name].selectExpr(f"{feed.key} AS record_id", "*")
        for feed in feeds
    }
    envelope_columns = schemas.concat_schemas(
        schemas.OPERATION, schemas.CHANGE_TIMES
    ).names
    return union_with_labels("feed", insert_dfs).selectExpr(
        f"* EXCEPT ({', '.join(envelope_columns)})", *envelope_columns
    )


def rescued_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts, dates and channels from rescued transaction data and write them to a table for replay.

    Returns one row per change with a recovered value. The raw history is not modified.
    """
    repaired_df = screening.repair_transactions(
        Extract(spark, data_dir).raw(TRANSACTIONS)
    )
    return (
        create_scratch_snapshot_table(spark, "repaired_transactions")
        .replace(repaired_df)
        .selectExpr(
            "transaction_id",
            "account_id",
            "op_type",
            "op_ts",
            "amount",
            "transaction_date",
            "channel",
            "amount_repaired",
            "date_repaired",
        )
    )
