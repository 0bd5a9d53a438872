"""Tests for running a corpus query by name from the command line."""

from quirelake.llm import __main__ as command_line
from tests.support import assert_rows, read_table_rows


def test_messages_without_quotes_are_thread_roots(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(["reply_threads", small_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    expected = [
        (*row.values(), 0) for row in read_table_rows(small_dir, "conversations")
    ]
    assert_rows(output_df.select("conv_id", "turn", "role", "text", "depth"), expected)
