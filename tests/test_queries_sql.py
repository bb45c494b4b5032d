"""Each job equals the SQL (DuckDB) that states its result over the same tables."""

import pytest

from eddy.plans import lines, records, sensors, students, words
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (sensors.key_readings, sensors.KEY_BY_SQL),
    (sensors.rolling_sum, sensors.ROLLING_SUM_SQL),
    (sensors.rolling_sum_carry_last, sensors.ROLLING_SUM_CARRY_LAST_SQL),
    (sensors.rolling_max, sensors.ROLLING_MAX_SQL),
    (sensors.rolling_min, sensors.ROLLING_MIN_SQL),
    (sensors.rolling_max_by, sensors.ROLLING_MAX_BY_SQL),
    (sensors.rolling_min_by, sensors.ROLLING_MIN_BY_SQL),
    (sensors.rolling_latest_max, sensors.ROLLING_LATEST_MAX_SQL),
    (sensors.rolling_all_aggregates, sensors.ROLLING_ALL_AGGREGATES_SQL),
    (sensors.sensor_latest_state, sensors.SENSOR_LATEST_STATE_SQL),
    (sensors.sensor_outlier_job, sensors.SENSOR_OUTLIER_JOB_SQL),
    (sensors.route_main, sensors.ROUTE_MAIN_SQL),
    (sensors.route_side, sensors.ROUTE_SIDE_SQL),
    (sensors.split_by_filter_readings, sensors.SPLIT_BY_FILTER_SQL),
    (sensors.connect_comap, sensors.CONNECT_COMAP_SQL),
    (sensors.union_routes, sensors.UNION_ALL_SQL),
    (sensors.events_rolling_latest_max, sensors.EVENTS_ROLLING_LATEST_MAX_SQL),
    (sensors.events_rolling_aggregates, sensors.EVENTS_ROLLING_AGGREGATES_SQL),
    (sensors.events_high_temp_warnings, sensors.EVENTS_HIGH_TEMP_WARNINGS_SQL),
    (lines.file_print_job, lines.FILE_PRINT_JOB_SQL),
    (lines.filter_contains, lines.FILTER_CONTAINS_SQL),
    (lines.replace_commas, lines.REPLACE_LITERAL_SQL),
    (lines.explode_fields, lines.EXPLODE_FIELDS_SQL),
    (lines.text_transform_job, lines.TEXT_TRANSFORM_JOB_SQL),
    (lines.parse_readings, lines.PARSE_READINGS_SQL),
    (lines.parse_readings_with_rejects, lines.PARSE_READINGS_WITH_REJECTS_SQL),
    (lines.parse_students, lines.PARSE_STUDENTS_SQL),
    (lines.parse_students_with_rejects, lines.PARSE_STUDENTS_WITH_REJECTS_SQL),
    (lines.sensor_reduce_job, lines.SENSOR_REDUCE_JOB_SQL),
    (lines.sensor_side_output_job, lines.SENSOR_SIDE_OUTPUT_JOB_SQL),
    (lines.sensor_threshold_split_job, lines.SENSOR_THRESHOLD_SPLIT_JOB_SQL),
    (lines.sensor_reject_report, lines.SENSOR_REJECT_REPORT_SQL),
    (lines.sensor_alarm_job, lines.SENSOR_ALARM_JOB_SQL),
    (words.trending_words_job, words.TRENDING_WORDS_JOB_SQL),
    (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.word_count_latest, words.WORD_COUNT_LATEST_SQL),
    (words.documents_filter_contains, words.DOCUMENTS_FILTER_CONTAINS_SQL),
    (words.documents_running_word_count, words.DOCUMENTS_RUNNING_WORD_COUNT_SQL),
    (records.format_students, records.FORMAT_STUDENTS_SQL),
    (students.student_register_job, students.STUDENT_REGISTER_JOB_SQL),
    (students.student_register_rejects, students.STUDENT_REGISTER_REJECTS_SQL),
    (records.source_collection, records.SOURCE_COLLECTION_SQL),
    (records.source_elements, records.SOURCE_ELEMENTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql)
