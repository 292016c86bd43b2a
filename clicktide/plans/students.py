"""Loads, upserts, change history and audits for the student topic and table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktide.batch.loads import insert_students
from clicktide.operators.decode import select_valid, decode_students
from clicktide.operators.quality import field_profile
from clicktide.operators.records import change_history, delivery_counts, without_repeats
from clicktide.plans.workspace import Workspace
from clicktide.schemas import STUDENT, STUDENT_FIELDS
from clicktide.session import cached
from clicktide.sinks import JdbcSink
from clicktide.sources.tables import read_table, stream_table
from clicktide.streaming.loads import (
    start_student_load,
    start_student_upsert,
    student_table,
)

TOPIC = "student_messages"


def decode_student_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each student message into a typed row, with ``valid`` set to false if parsing fails."""
    decoded = decode_students(read_table(spark, data_dir, TOPIC))
    return decoded.select("seq", *STUDENT_FIELDS, col("error").isNull().alias("valid"))


def student_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and value types in the student topic, including fields that the load ignores."""
    return field_profile(read_table(spark, data_dir, TOPIC), STUDENT_FIELDS)


def student_load_job(
    spark: SparkSession, data_dir: str, database: JdbcSink | None = None
) -> DataFrame:
    """Stream the student topic into ``database``, or a new file-based table if omitted, and return the table."""
    workspace = Workspace(spark, "student-load")
    target = database or workspace.table("students", STUDENT)
    messages = stream_table(spark, data_dir, TOPIC, bounded=True)
    run = workspace.backlog_run(data_dir, TOPIC)
    start_student_load(
        messages, target, run, quarantine=workspace.quarantine
    ).awaitTermination()
    return target.read(spark)


def student_bulk_insert(
    spark: SparkSession,
    data_dir: str,
    database: JdbcSink | None = None,
    writers: int | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Copy the student table to a JDBC or file sink, and append the topic's backlog in one load.

    ``writers`` defaults to five for JDBC and one per task for a file sink, where ``batch_size`` sets the rows per file.
    """
    workspace = Workspace(spark, "student-insert")
    if database is None:
        target = replace(
            workspace.table("students", STUDENT),
            writers=writers,
            rows_per_file=batch_size,
        )
    else:
        target = replace(
            database,
            writers=writers or database.writers,
            batch_size=batch_size or database.batch_size,
        )
    target.write(read_table(spark, data_dir, "students"))
    insert_students(
        read_table(spark, data_dir, TOPIC), target, quarantine=workspace.quarantine
    )
    return target.read(spark)


def student_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the student table by id, and return each row with its outcome."""
    workspace = Workspace(spark, "student-upsert")
    students = read_table(spark, data_dir, "students")
    target = student_table(workspace.path("students"))
    target.reset(students)
    messages = stream_table(spark, data_dir, TOPIC, bounded=True)
    run = workspace.backlog_run(data_dir, TOPIC)
    start_student_upsert(
        messages, target, run, quarantine=workspace.quarantine
    ).awaitTermination()

    merged = target.read(spark)
    was_upserted = col("updated_ms").isNotNull()
    existing_ids = students.select("id", lit("replaced").alias("outcome")).distinct()
    upserted = (
        merged.where(was_upserted)
        .join(existing_ids, "id", "left")
        .fillna({"outcome": "inserted"})
    )
    untouched = merged.where(~was_upserted).withColumn("outcome", lit("untouched"))
    return upserted.unionByName(untouched).select(*STUDENT_FIELDS, "outcome")


def student_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student table without duplicates caused by restarts, identifying ids with conflicting records."""
    deduped = without_repeats(
        read_table(spark, data_dir, "students"), "id", STUDENT_FIELDS
    )
    return Workspace(spark, "student-dedup").store(deduped, "students")


def student_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose counts differ between the student topic and the student table."""
    counts = delivery_counts(
        _read_valid_students(spark, data_dir),
        read_table(spark, data_dir, "students"),
        STUDENT_FIELDS,
    )
    return counts.where(col("sent") != col("stored"))


def student_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table that tracks the record versions of each student id over time."""
    with cached(_read_valid_students(spark, data_dir)) as messages:
        return Workspace(spark, "student-history").store(
            change_history(messages, "id", STUDENT_FIELDS), "history"
        )


def _read_valid_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid(decode_students(read_table(spark, data_dir, TOPIC)))
