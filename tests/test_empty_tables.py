"""Tests that every query handles empty input tables."""

import pytest

from stationcast.operators.logger_parsing import NoDataFilesError
from stationcast.plans.catalog import all_queries
from tests.awkward_fleet import shared_models, write_tables

QUERIES = all_queries()
QUERIES_REQUIRING_FILES = [
    "preprocess_logger_files",
    "logger_files_to_forecasts",
    "train_evaluate_publish",
    "run_study_from_settings",
    "logger_file_manifest",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), shared_models=shared_models())


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_REQUIRING_FILES, "tune_window_and_rate"})
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FILES)
def test_raises_when_no_data_files_found(spark, empty_dir, name):
    with pytest.raises(NoDataFilesError):
        QUERIES[name](spark, empty_dir)


def test_tuning_without_data_lists_all_candidates_and_selects_none(spark, empty_dir):
    rows = QUERIES["tune_window_and_rate"](spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, 0, None, None, False)] * 6
