"""Python workers never materialize a converted copy of an entire Arrow batch."""

import tracemalloc

import pyarrow as pa

from stationcast.learning.arrays import numpy_rows
from stationcast.sources.logger_folders import write_logger_files

# Synthetic logger files.
FILES = pa.record_batch(
    {
        "station_id": [1] * 1000,
        "path": [f"{i}.dat" for i in range(1000)],
        "content": ["21.5 \N{DEGREE CELSIUS}\n" * 1000] * 1000,
    }
)


def measure_peak_bytes(iterator_fn, data) -> int:
    tracemalloc.start()
    try:
        for _ in iterator_fn(data):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_numpy_rows_converts_with_bounded_memory():
    assert list(numpy_rows(FILES.columns)) == [
        tuple(row.values()) for row in FILES.to_pylist()
    ]
    assert measure_peak_bytes(numpy_rows, FILES.columns) < FILES.nbytes / 4


def test_write_logger_files_uses_bounded_memory(spark, tmp_path, monkeypatch):
    files = spark.createDataFrame([], "station_id long, path string, content string")
    captured_udfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(files),
            "mapInArrow",
            lambda df, func, _: captured_udfs.append(func) or df,
        )
        write_logger_files(files, str(tmp_path))
    assert measure_peak_bytes(captured_udfs[0], iter([FILES])) < FILES.nbytes / 4
    assert len(list((tmp_path / "1").iterdir())) == len(FILES)
    assert (tmp_path / "1/999.dat").read_text("utf-8") == FILES["content"][999].as_py()
