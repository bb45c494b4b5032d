"""Record rendering and collection jobs over readings and student rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import sensor_reading_text, student_text
from eddy.session import read_table
from eddy.sinks.text import print_rows
from eddy.sources.collection import grouped_as_lists

STUDENT_FIELDS = ["id", "name", "age", "phone", "address"]


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_roster").select(*STUDENT_FIELDS, "roster", "pos")


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as ``SensorReading{id='...', timestamp=..., temperature=...}``."""
    df = read_table(spark, folder, "sensor_readings")
    return df.select("seq", sensor_reading_text().alias("line"))


def format_students(spark: SparkSession, folder: str) -> DataFrame:
    """Each student record as ``student{id='...', name='...', age=..., phone='...', adress='...'}``."""
    return roster(spark, folder).select("roster", "pos", student_text().alias("line"))


def student_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rosters as collections in list order, each record rendered as a student line and printed under its roster's name."""
    lines = format_students(spark, folder)
    return print_rows(lines, [(F.col("roster"), F.col("line"))], "student-collections").select(lines.columns)


def source_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The roster records as a table keeping each record's list position."""
    return roster(spark, folder)


def source_elements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per roster holding its whole list of students in position order."""
    return grouped_as_lists(roster(spark, folder), "roster", "pos", STUDENT_FIELDS, "students")


# -- Result SQL (DuckDB) ----------------------------------------------------------

FORMAT_STUDENTS_SQL = """
SELECT roster, pos,
       'student{id=''' || coalesce(id, 'null') || ''', name=''' || coalesce(name, 'null') || ''', age=' || age
       || ', phone=''' || coalesce(phone, 'null') || ''', adress=''' || coalesce(address, 'null') || '''}' AS line
FROM student_roster"""

STUDENT_COLLECTION_JOB_SQL = FORMAT_STUDENTS_SQL

SOURCE_COLLECTION_SQL = "SELECT id, name, age, phone, address, roster, pos FROM student_roster"

SOURCE_ELEMENTS_SQL = """
SELECT roster, list({'id': id, 'name': name, 'age': age, 'phone': phone, 'address': address} ORDER BY pos) AS students
FROM student_roster GROUP BY roster"""
