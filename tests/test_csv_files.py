"""Test reading and writing CSV files on disk. All lines, including corrupt ones, are synthetic."""

import os
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, regexp_extract

from playtally.errors import InputNotFoundError
from playtally.model.forest import SalesModel
from playtally.operators import replay
from playtally.operators.cleaning import get_complete_listings, filter_scorable
from playtally.plans.market import train_and_report
from playtally.plans.replay import replay_publish_csv
from playtally.schemas import CSV_HEADER, LISTING_SCHEMA
from playtally.sources import csv_files
from playtally.sources.tables import read_table
from playtally.storage.tables import read_published
from playtally.streaming.job import append_to_folder
from tests.support import (
    create_df,
    listing,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

HEADER = ",".join(CSV_HEADER)
LINE = "1,Paper Regatta,Orb,2006,Tactics,Fern Works,0.1,0.2,0.3,0.4,1.0,2025-03-24 10:00:00"


@pytest.fixture
def inbox(tmp_path):
    path = tmp_path / "inbox"
    path.mkdir()
    return path


def read_inbox(inbox, folder):
    records = append_to_folder(
        csv_files.read_feed_stream(folder.spark, str(inbox)), folder
    ).catch_up()
    return records.withColumn("file_id", regexp_extract("file_id", r"(\w+)\.csv$", 1))


def test_malformed_export_field_does_not_affect_other_fields(spark, tmp_path):
    export = tmp_path / "export.csv"
    header = ",".join(CSV_HEADER[:-1])
    lines = [
        '1,"He said ""go"", twice",Orb,2006.0,N/A,Back\\,"0,35",NaN,1e999,,1.5,x',
        "?, cut ",
    ]
    export.write_text("\n".join([header, lines[0], "", header, lines[1]]))
    assert collect_sorted_rows(csv_files.read_export(spark, str(export))) == [
        (None, " cut ", *[None] * 9),
        (
            1,
            'He said "go", twice',
            "Orb",
            2006,
            None,
            "Back\\",
            None,
            None,
            None,
            None,
            1.5,
        ),
    ]


def test_missing_export_raises_unless_missing_ok(spark, tmp_path):
    missing_path = str(tmp_path / "absent.csv")
    with pytest.raises(InputNotFoundError, match="absent.csv"):
        csv_files.read_export(spark, missing_path)
    empty_df = csv_files.read_export(spark, missing_path, missing_ok=True)
    assert empty_df.isEmpty() and empty_df.columns == LISTING_SCHEMA.names


def test_export_parses_identically_from_file_and_table(spark, awkward_dir, tmp_path):
    export = tmp_path / "export.csv"
    lines = fetch_sql_rows("SELECT line_text FROM history_csv", awkward_dir)
    export.write_text("".join(f"{line}\n" for (line,) in lines), encoding="utf-8")
    from_table = csv_files.parse_export_lines(
        read_table(spark, awkward_dir, "history_csv")
    )
    from_file = csv_files.read_export(spark, str(export))
    expected = collect_sorted_rows(
        get_complete_listings(from_table), *LISTING_SCHEMA.names
    )
    assert collect_sorted_rows(get_complete_listings(from_file)) == expected


def test_read_export_skips_only_lines_with_malformed_quoting(spark, tmp_path):
    valid_lines = [
        '1,"a ""b"", c",""',
        "2,lone\rreturn",
        "3" + ',""' * 140_000,
        '4,"windows"\r',
    ]
    malformed_lines = ['5,"open', '6,in"side', '7,"closed"early', '8, "padded"']
    (tmp_path / "export.csv").write_bytes(
        "\n".join(valid_lines + malformed_lines).encode()
    )
    assert collect_sorted_rows(
        csv_files.read_export(spark, str(tmp_path)), "game_rank", "game_name"
    ) == [
        (1, 'a "b", c'),
        (2, "lone\rreturn"),
        (3, None),
        (4, "windows"),
    ]


def test_train_and_report_builds_report_and_model_from_export(folder):
    export = folder / "export.csv"
    with pytest.raises(InputNotFoundError):
        train_and_report(export, folder)
    assert collect_sorted_rows(
        read_published(folder / "report/cards"), "total_games"
    ) == [(0,)]

    lines = [
        f"{n},Game,Orb,{2000 + n % 2},Kart,Fern Works,,,,,{n % 2 * 4}"
        for n in range(60)
    ]
    export.write_bytes("\n".join([HEADER, *lines, "60,Undated,Orb,N/A,Opera"]).encode())
    cards = {card.choice: card for card in train_and_report(export, folder).collect()}
    assert (cards["Tümü"].total_games, cards["Tümü"].training_rows) == (61, 60)
    assert (cards["Opera"].training_rows, cards["Opera"].rmse) == (0, None)
    assert cards["Kart"].rmse < 2 and SalesModel.load(folder / "model").sales.rows == 60


def test_export_without_complete_listings_produces_report_but_no_model(folder):
    (folder / "export.csv").write_bytes(b"1,Undated,Orb")
    cards = train_and_report(folder / "export.csv", folder)
    assert collect_sorted_rows(cards, "total_games", "training_rows", "rmse") == [
        (1, 0, None)
    ]
    assert not SalesModel.is_saved(folder / "model")


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_feed_parses_identically_from_files_and_table(
    spark, request, tables, inbox, folder
):
    files = read_table(spark, request.getfixturevalue(tables), "feed_files")
    for file_id, text in collect_sorted_rows(files, "file_id", "file_text"):
        (inbox / f"{file_id}.csv").write_bytes(text.encode())
    records = read_inbox(inbox, folder).withColumn(
        "file_id", col("file_id").cast("long")
    )
    assert collect_sorted_rows(records) == collect_sorted_rows(
        csv_files.parse_feed_files(files)
    )


def test_records_from_irregular_files_keep_file_id_and_line_number(inbox, folder):
    texts = {
        "empty_first_line": f"\n{LINE}\n{LINE}\n",
        "lone_return": f"{HEADER}\n{LINE.replace(' ', chr(13), 1)}\n",
        "no_header": f"{LINE}\n{LINE}",
        "very_wide": f"{HEADER}\n{',' * 140_000}\n{LINE}\n",
    }
    for name, text in texts.items():
        (inbox / f"{name}.csv").write_bytes(text.encode())
    assert collect_sorted_rows(
        filter_scorable(read_inbox(inbox, folder)), "file_id", "line_no"
    ) == [
        ("empty_first_line", 2),
        ("empty_first_line", 3),
        ("lone_return", 2),
        ("no_header", 2),
        ("very_wide", 3),
    ]


def test_processed_files_can_be_archived(spark, inbox, folder, tmp_path):
    records = csv_files.read_feed_stream(
        spark, str(inbox), archive=str(tmp_path / "archive")
    )
    spark.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    try:
        for name in ("first.csv", "second.csv"):
            (inbox / name).write_text(f"{HEADER}\n{LINE}\n")
            output_df = append_to_folder(records, folder).catch_up()
    finally:
        spark.conf.unset("spark.sql.streaming.fileSource.cleaner.numThreads")
    assert output_df.count() == 2
    assert (
        list(tmp_path.glob("archive/**/first.csv"))
        and not (inbox / "first.csv").exists()
    )


def test_corrupt_files_do_not_stop_the_stream(inbox, folder):
    (inbox / "empty.csv").write_text("")
    (inbox / "cut.csv").write_text(f'{HEADER}\n{LINE}\n2,"Cut in mid')
    (inbox / "wide.csv").write_text(f"{HEADER}\n{',' * 50_000}\n{LINE}\n")
    (inbox / "binary.csv").write_bytes(bytes(range(256)) * 4)
    assert filter_scorable(read_inbox(inbox, folder)).count() == 2


def test_file_with_old_modification_time_is_still_read(inbox, folder):
    (inbox / "new.csv").write_text(f"{HEADER}\n{LINE}\n")
    read_inbox(inbox, folder)
    (inbox / "restored.csv").write_text(f"{HEADER}\n{LINE}\n")
    os.utime(inbox / "restored.csv", (1e9, 1e9))
    assert read_inbox(inbox, folder).count() == 2


def test_republishing_uses_new_file_names_so_stream_reads_both_runs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", game_history=[listing(1), listing(2, genre="N/A")]
    )
    output = str(tmp_path / "job")
    replay_publish_csv(spark, data_dir, output, datetime(2025, 5, 1))
    records = replay_publish_csv(spark, data_dir, output, datetime(2025, 5, 2))
    assert collect_sorted_rows(records, "game_rank", "transaction_time") == [
        (1, "2025-05-01 00:00:00"),
        (1, "2025-05-02 00:00:00"),
    ]


def test_transaction_time_defaults_to_current_time(spark):
    records = replay.with_transaction_time(
        get_complete_listings(create_df(spark, "game_history", [listing(1)]))
    )
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    timestamp = datetime.fromisoformat(records.first().transaction_time).replace(
        tzinfo=session_tz
    )
    assert abs(datetime.now(session_tz) - timestamp) < timedelta(minutes=5)
