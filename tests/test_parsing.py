"""Fuzz the CSV and JSON summary parsers against pure-Python reference parsers. All corruption is synthetic."""

import json
import math
import random
import re

from tests.odd_tables import BOUNDARY_TIMESTAMPS, make_co2_file, make_temperature_file
from tests.support import MONTHS, assert_rows_equal, write_input
from thermocast.plans import ingestion, summaries

N_TEXTS = 3000
CSV_FUZZ_TOKENS = [
    "",
    "",
    "\n",
    "\r\n",
    "\r",
    ",",
    " ",
    "\t",
    "#",
    "0",
    "-",
    "e",
    ".",
    '"',
    " ",
    "Year,",
    "co2,",
]
JSON_FUZZ_TOKENS = [
    "",
    "",
    " ",
    "\n",
    ",",
    '"',
    "\\",
    "{",
    "}",
    "[",
    "]",
    "0",
    "-",
    "e9",
    "NaN",
    "null",
    "é",
    "'",
    "//",
]


def corrupt_text(rng, text, tokens):
    """Apply up to three random insertions, replacements or deletions, biased towards the start and end of the text."""
    for _ in range(rng.randrange(4)):
        offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=6)])
        text = text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(2) :]
    return text


def number(cell):
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell, re.ASCII)
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def parse_bounded_int(cell, min_value, max_value):
    return (
        int(cell)
        if re.fullmatch(r"\d+", cell, re.ASCII) and min_value <= int(cell) <= max_value
        else None
    )


def records(header, lines):
    """Yield each line number and its trimmed cells keyed by column name, using the first of any duplicate columns."""
    for line_no, line in lines:
        cells = [cell.strip(" ") for cell in line.split(",")] + [""] * len(header)
        yield line_no, {name: cells[header.index(name)] for name in header}


def temperature_rows(text):
    lines = [
        (line_no, line)
        for line_no, line in enumerate(re.split(r"\r?\n", text), 1)
        if line
    ]
    if "Year" not in lines[0][1].split(","):
        lines = lines[1:]
    header = lines[0][1].split(",")
    if {"Year", *MONTHS} <= set(header):
        for line_no, cells in records(header, lines[1:]):
            if len(cells["Year"]) == 4 and (
                year := parse_bounded_int(cells["Year"], 1000, 9999)
            ):
                yield from (
                    (line_no, year, month, number(cells[name]))
                    for month, name in enumerate(MONTHS, 1)
                )


def co2_rows(text):
    lines = enumerate((line.partition("#")[0] for line in re.split(r"\r?\n", text)), 1)
    (_, header_line), *body = [
        (line_no, line) for line_no, line in lines if line.strip(" ")
    ]
    header = [name.strip(" ").lower() for name in header_line.split(",")]
    value_columns = [
        name for name in ("monthly_average", "average", "co2") if name in header
    ]
    if value_columns and {"year", "month"} <= set(header):
        for line_no, cells in records(header, body):
            year = parse_bounded_int(cells["year"], 1000, 9999)
            month = parse_bounded_int(cells["month"], 1, 12)
            if year and month:
                yield line_no, year, month, number(cells[value_columns[0]])


def reference_document_verdict(text):
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "unreadable", None, None, None
    metrics = document["metrics"] if isinstance(document.get("metrics"), dict) else {}
    best_model_name = document.get("best_model_name")
    if not isinstance(best_model_name, str):
        return "no_best", None, None, len(metrics)
    if best_model_name not in metrics:
        return "best_not_in_metrics", best_model_name, None, len(metrics)
    rmse = (
        metrics[best_model_name].get("rmse")
        if isinstance(metrics[best_model_name], dict)
        else None
    )
    if type(rmse) in (int, float) and math.isfinite(rmse):
        return "ok", best_model_name, float(rmse), len(metrics)
    return "no_rmse", best_model_name, None, len(metrics)


def assert_parsing_matches_reference(
    spark, folder, job, path, seed_texts, reference_parser
):
    rng = random.Random(0)
    texts = [
        corrupt_text(rng, rng.choice(seed_texts), CSV_FUZZ_TOKENS)
        for _ in range(N_TEXTS)
    ]
    write_input(
        folder,
        "data_files",
        [
            (series_id, series_id, path, BOUNDARY_TIMESTAMPS[0], text)
            for series_id, text in enumerate(texts)
        ],
    )
    assert_rows_equal(
        job(spark, folder),
        [
            (series_id, *row)
            for series_id, text in enumerate(texts)
            for row in reference_parser(text)
        ],
    )


def test_corrupted_temperature_files(spark, tmp_path):
    csv_text = make_temperature_file([".12", "-.05", "1"] * 7)
    seed_texts = [csv_text, f"2020,a title\n\n{csv_text}\n"]
    job = ingestion.ingest_temperature_files
    assert_parsing_matches_reference(
        spark, tmp_path, job, "data/temperature.csv", seed_texts, temperature_rows
    )


def test_corrupted_co2_files(spark, tmp_path):
    seed_texts = [
        make_co2_file(4),
        f"# a comment\r\n  \r\n{make_co2_file(4).upper()} # another\n",
    ]
    assert_parsing_matches_reference(
        spark,
        tmp_path,
        ingestion.ingest_co2_files,
        "data/co2.csv",
        seed_texts,
        co2_rows,
    )


def test_corrupted_summaries(spark, tmp_path):
    rng = random.Random(0)
    seed_text = json.dumps(
        {
            "metrics": {"a.b": {"rmse": 0.25, "r2": math.nan}, "NaN": {}},
            "best_model_name": "a.b",
        }
    )
    texts = [corrupt_text(rng, seed_text, JSON_FUZZ_TOKENS) for _ in range(N_TEXTS)]
    write_input(
        tmp_path,
        "summary_docs",
        [(i, i, BOUNDARY_TIMESTAMPS[0], text) for i, text in enumerate(texts)],
    )
    expected = [
        (i, i, *reference_document_verdict(text)) for i, text in enumerate(texts)
    ]
    assert len({row[2] for row in expected}) == 5
    assert_rows_equal(summaries.parse_summary_documents(spark, tmp_path), expected)
