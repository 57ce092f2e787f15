"""Test that large exports of forecast responses are compressed on disk."""

import gzip
import json

from thermocast.plans import forecasts


def test_large_export_is_gzipped_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forecasts, "MAX_PLAIN_EXPORT_BYTES", 1000)
    response = {
        "model_name": "Prévision",
        "forecast": [{"Temperature_Forecast": step / 7} for step in range(300)],
    }
    response_json = json.dumps(response, ensure_ascii=False)
    responses_df = spark.sql(
        "SELECT id AS series_id, ? AS response_json FROM range(20)", [response_json]
    )
    assert (
        forecasts.save_responses(responses_df, str(tmp_path))
        .sort("series_id")
        .collect()
        == responses_df.collect()
    )
    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("response_files/*/part-*")
    ]
    records = [
        json.loads(line)
        for part in compressed_parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert sorted((record["series_id"], record["response"]) for record in records) == [
        (n, response) for n in range(20)
    ]
    assert sum(map(len, compressed_parts)) < 20 * len(response_json) / 3
