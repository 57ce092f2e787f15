"""Small input tables covering edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.support import MONTHS, write_input

NAN, INF = math.nan, math.inf
INVALID_VALUES = [None, NAN, INF, -INF]
SERIES_IDS = range(1, 31)
MODEL_NAMES = [
    "Linear Regression",
    "Decision Tree",
    "Random Forest",
    "Gradient Boosting",
]
HEADER = ",".join(["Year", *MONTHS])

VALID_NUMERIC_CELLS = [
    ".12",
    "-.05",
    " 1.0 ",
    "1e0",
    "+1.",
    "-0",
    "2E-1",
    "007.5",
    "1.e-1",
]
INVALID_NUMERIC_CELLS = [
    "***",
    " *** ",
    "",
    "  ",
    "0x1A",
    "1.0d",
    "1f",
    "1_000",
    "inf",
    "NaN",
    "−1",
    "５",
    "1e999",
]
INVALID_NUMERIC_CELLS += [".", "\t1", "1e"]

# Cutoff times for the merge and the rollback, and timestamps around them.
CUTOFFS = [datetime(2025, 7, 1), datetime(2026, 1, 10)]
BOUNDARY_TIMESTAMPS = [
    cutoff + timedelta(seconds=offset)
    for cutoff in CUTOFFS
    for offset in (-9e5, -1, 0, 1)
]


def month(offset, start_year=2000):
    """Return the first day of the month ``offset`` months after January of ``start_year``."""
    return date(start_year + offset // 12, offset % 12 + 1, 1)


def make_temperature_file(values, start_year=2000):
    """Build a well-formed temperature CSV from consecutive monthly values."""
    cells = [*map(str, values), *["***"] * (-len(values) % 12)]
    lines = (
        f"{start_year + i // 12},{','.join(cells[i : i + 12])}"
        for i in range(0, len(cells), 12)
    )
    return "\n".join([HEADER, *lines])


def make_co2_file(n_months, start_year=2000):
    """Build a well-formed CO2 CSV with an upward trend and seasonality."""
    values = [370 + i / 6 + 2 * math.sin(i / 2) for i in range(n_months)]
    lines = (
        f"{start_year + i // 12},{i % 12 + 1},{value:.2f}"
        for i, value in enumerate(values)
    )
    return "\n".join(["year,month,average", *lines])


def write_deliveries(data_dir, batch_index, values_by_series):
    """Append each series' temperature and CO2 files to ``data_files``. Later batches supersede earlier ones."""
    files = [
        (series_id, "data/temperature.csv", make_temperature_file(values))
        for series_id, values in values_by_series.items()
    ]
    files += [
        (series_id, "data/co2.csv", make_co2_file(len(values)))
        for series_id, values in values_by_series.items()
    ]
    rows = [
        (100 * batch_index + i, series_id, path, BOUNDARY_TIMESTAMPS[batch_index], text)
        for i, (series_id, path, text) in enumerate(files)
    ]
    write_input(data_dir, "data_files", rows)


def generate_autocorrelated_anomalies(draw, n_months, noise_std=0.1):
    """Generate monthly anomalies from an AR(1) process."""
    values = [0.5]
    for _ in range(n_months):
        values.append(round(0.1 + 0.8 * values[-1] + draw.gauss(0, noise_std), 2))
    return values[1:]


def series_catalog(draw):
    regions = ["North", "north", "Île", None]
    site_ids = [1, 1, 2, 3, 99, None]
    return [
        (series_id, f"series {series_id}", draw.choice(regions), draw.choice(site_ids))
        for series_id in [*SERIES_IDS[2:], 77]
    ]


def data_files(draw):
    def make_year_line(year, n_cells=12):
        return ",".join(
            [
                year,
                *draw.choices(
                    VALID_NUMERIC_CELLS * 3 + INVALID_NUMERIC_CELLS, k=n_cells
                ),
            ]
        )

    years = [
        "2000",
        " 2001 ",
        "2001",
        "02002",
        "999",
        "0999",
        "2002.0",
        "+2002",
        "Year",
        "２００２",
        "2003",
    ]
    body = "\n".join(
        [
            *map(make_year_line, years),
            "",
            " ",
            make_year_line("2004", 5),
            "2005",
            "made-up footer # text",
        ]
    )
    reversed_columns_csv = (
        ",".join([*reversed(MONTHS), "Year", "Jan"])
        + "\n"
        + ",".join([*map(str, range(12)), "2001", "9"])
    )
    temperature_csvs = [
        f"{HEADER}\n{body}",
        f"\n\nA title, with a comma\n\n{HEADER},Extra\n{body}\n".replace("\n", "\r\n"),
        f"{HEADER}\n{make_year_line('2000')}\n{make_year_line('2001')}\r",
        reversed_columns_csv,
        f"One title\nAnother title\n{HEADER}\n{body}",
        f"Year\n{HEADER}\n{body}",
        f" \n{HEADER}\n{body}",
        f"{HEADER.upper()}\n{body}",
        f"{HEADER.replace(',', ', ')}\n{body}",
        f"{HEADER[:-4]}\n{body}",
        f"{HEADER}\n2000,***",
        HEADER,
        "",
        None,
    ]
    readings = "2000,1,1.5,2\n2000,01,2.5,3 # again\n 02001 , 2 , -99.99 \n2001,13,1\n2001,0,1\n2001,+3,1\n2001,4\n"
    readings += "2001,5,junk,4\n#2001,6,1\n2001,7#,1\n   \n2001,8,1e2\r# kept return\n"
    readings += "2001,1,3,3\n2001,1,4,4\n99999999999,1,1"
    co2_csvs = [
        f"# comment\n  # indented\n\nyear,month,average\n{readings}",
        f" Year , MONTH ,Average, Monthly_Average # names\n{readings}".replace(
            "\n", "\r\n"
        ),
        f"year,month,co2,co2\n{readings}",
        "average,month,year\n400,1,2001\n401,12,2001",
        f"year,month,co2,average\n{readings}",
        f"year,month,ppm\n{readings}",
        f"Title\nyear,month,average\n{readings}",
        f"year,average\n{readings}",
        "year,month,average\n2000,1,***",
        "# nothing else",
        "",
        None,
    ]
    rows = [
        (series_id, "data/temperature.csv", BOUNDARY_TIMESTAMPS[3], text)
        for series_id, text in enumerate(temperature_csvs, 1)
    ]
    rows += [
        (series_id, "data/co2.csv", BOUNDARY_TIMESTAMPS[3], text)
        for series_id, text in enumerate(co2_csvs, 1)
    ]
    rows += [
        (
            series_id,
            "data/temperature.csv",
            BOUNDARY_TIMESTAMPS[0],
            draw.choice(temperature_csvs),
        )
        for series_id in SERIES_IDS[:14]
    ]
    rows += [
        (series_id, "data/co2.csv", BOUNDARY_TIMESTAMPS[1], make_co2_file(30))
        for series_id in SERIES_IDS[5:12]
    ]
    rows.append((15, "legacy/co2.csv", BOUNDARY_TIMESTAMPS[0], make_co2_file(30)))
    rows.append(
        (15, "data/Temperature.csv", BOUNDARY_TIMESTAMPS[0], temperature_csvs[0])
    )
    series_specs = [
        (13, 0.1),
        (14, 0.1),
        (15, 0.1),
        (60, 0.1),
        (90, 0.2),
        (80, 3.0),
        (40, 0.0),
    ]
    for series_id, (n_months, noise_std) in enumerate(series_specs, 16):
        for _ in range(2):
            text = make_temperature_file(
                generate_autocorrelated_anomalies(draw, n_months, noise_std)
            )
            rows.append(
                (series_id, "data/temperature.csv", BOUNDARY_TIMESTAMPS[2], text)
            )
        rows.append(
            (series_id, "data/co2.csv", BOUNDARY_TIMESTAMPS[2], make_co2_file(n_months))
        )
    return [(file_id, *row) for file_id, row in enumerate(rows)]


def temp_matrix(draw):
    cells = VALID_NUMERIC_CELLS * 4 + INVALID_NUMERIC_CELLS + [None, "1,5", "1\n"]
    years = [2000, 2001, 2002, 2003, 99, 10000, None]
    return [
        (
            row_id,
            draw.choice(SERIES_IDS),
            draw.choice(years),
            *draw.choices(cells, k=12),
        )
        for row_id in range(150)
    ]


def co2_monthly(draw):
    years = [2000, 2001, 2002, 2004, 99, None]
    months = [*range(14), None]
    values = [380.5, 381.0, 0.0, -99.99] * 3
    return [
        (
            row_id,
            draw.randint(1, 4),
            draw.choice(years),
            draw.choice(months),
            draw.choice(values + INVALID_VALUES),
        )
        for row_id in range(600)
    ]


def observations(draw):
    lengths = [
        1,
        2,
        11,
        12,
        13,
        14,
        15,
        16,
        17,
        18,
        19,
        20,
        21,
        26,
        40,
        40,
        60,
        60,
        150,
        170,
        200,
        50,
        70,
        90,
        30,
        45,
    ]
    rows = []
    for series_id, n_months in enumerate(lengths, 1):
        start = draw.randrange(12)
        for i, anomaly in enumerate(
            generate_autocorrelated_anomalies(
                draw, n_months, 0 if series_id == 15 else 0.3
            ),
            start,
        ):
            co2 = {15: 400.1, 16: 400.1, 17: 380 + i / 4}.get(
                series_id, round(380 + i / 6 + draw.gauss(0, 1), 2)
            )
            reported_co2 = -99.99 if series_id == 18 and i % 9 == 0 else co2
            rows.append(
                (
                    series_id,
                    month(i),
                    anomaly,
                    reported_co2,
                    draw.choice(BOUNDARY_TIMESTAMPS),
                )
            )
            while series_id > 21 and draw.random() < 0.4:
                revised = draw.choice([anomaly, 0.25, *INVALID_VALUES]), draw.choice(
                    [co2] * 9 + INVALID_VALUES
                )
                rows.append(
                    (
                        series_id,
                        month(i + draw.choice([0, 0, 0, 5])),
                        *revised,
                        draw.choice(BOUNDARY_TIMESTAMPS),
                    )
                )
    rows += [
        (27, month(i), draw.choice(INVALID_VALUES), 400.0, BOUNDARY_TIMESTAMPS[0])
        for i in range(20)
    ]
    rows += [
        (
            28,
            month(i * 290, 1678),
            i % 5 / 4,
            280.0 + i * i % 17,
            BOUNDARY_TIMESTAMPS[0],
        )
        for i in range(24)
    ]
    rows += [
        (29, month(i * 12), i % 7 / 4, 300.0 + i * i % 11, BOUNDARY_TIMESTAMPS[0])
        for i in range(45)
    ]
    draw.shuffle(rows)
    rows = [(obs_id, *row) for obs_id, row in enumerate(rows)]
    return rows + draw.choices(rows, k=200)


def generate_random_tree(draw, max_depth):
    """Generate a random tree whose split thresholds include exact input values."""
    thresholds = [
        [2001.0, 2010.5],
        [3.0, 6.5],
        [385.123, 400.1],
        [0.25, 0.5],
        [0.5, 0.755],
    ]
    nodes = []

    def add_node(remaining_depth):
        nodes.append(
            node := dict(feature=None, threshold=None, lo=None, hi=None, leaf=None)
        )
        node_index = len(nodes) - 1
        if remaining_depth and draw.random() < 0.8:
            feature = draw.randrange(5)
            node.update(feature=feature, threshold=draw.choice(thresholds[feature]))
            node.update(
                hi=add_node(remaining_depth - 1), lo=add_node(remaining_depth - 1)
            )
        else:
            node["leaf"] = draw.randint(-4, 12) / 32
        return node_index

    add_node(max_depth)
    return nodes


def saved_models(draw):
    rows, model_ids = [], count(1)
    for series_id in [series_id for series_id in SERIES_IDS if series_id % 7] + [88]:
        for name, n_trees in zip(MODEL_NAMES, (0, 1, 5, 30)):
            weights = (
                [0.0] * 5
                if n_trees
                else [0.001, -0.01, 0.002, draw.uniform(0.2, 0.7), 0.2]
            )
            scalar_fields = (
                draw.choice([0.1, 0.2, 0.7]),
                draw.choice([0.0, 0.1, 0.3]),
                0.125 if n_trees else -2.5,
            )
            if draw.random() < 0.85:
                trees = [generate_random_tree(draw, 4) for _ in range(n_trees)]
                rows.append(
                    (
                        next(model_ids),
                        series_id,
                        name,
                        draw.choice(BOUNDARY_TIMESTAMPS),
                        *scalar_fields,
                        weights,
                        trees,
                    )
                )
    return rows


def generate_random_network(draw, model_name):
    """Generate scaling statistics and random layers. The graph layer's two kernels have no bias."""
    shapes = {
        "ANN": [(5, 64), (64, 32), (32, 1)],
        "CNN": [(2, 32), (128, 32), (32, 1)],
        "GCN": [(1, 16), (5, 5), (80, 16), (16, 1)],
    }
    layers = []
    for i, (n_rows, n_columns) in enumerate(shapes[model_name]):
        bias, *kernel = (
            [draw.gauss(0, 0.15) for _ in range(n_columns)] for _ in range(n_rows + 1)
        )
        layers.append(
            {"kernel": kernel, "bias": [] if model_name == "GCN" and i < 2 else bias}
        )
    return (
        [2005.0, 6.5, 390.0, 0.5, 0.5],
        [6.0, 3.5, 20.0, 0.4, draw.choice([0.0, 0.4])],
        layers,
    )


def saved_networks(draw):
    names = ["ANN", "CNN", "GCN"] * 6
    rows = [
        (i, 11 + i // 3 * 3, name, *generate_random_network(draw, name))
        for i, name in enumerate(names)
    ]
    return [*rows, (99, 24, "ANN", None, *generate_random_network(draw, "ANN")[1:])]


def run_models(draw):
    series_by_run = {
        run_id: series_id
        for _, series_id, _, _, run_id, *_ in table("model_versions")[::-1]
        if run_id
    }
    rows = []
    for run_id, series_id in series_by_run.items():
        name = draw.choice([*MODEL_NAMES, "ANN", "CNN", "GCN"])
        weights = [0.0] * 5
        trees = []
        network = ([], [], [])
        if name == MODEL_NAMES[0]:
            weights[3] = 0.5
        elif name in MODEL_NAMES:
            trees = [generate_random_tree(draw, 3) for _ in range(3)]
        else:
            weights = []
            network = generate_random_network(draw, name)
        if draw.random() < 0.9:
            rows.append(
                (
                    run_id,
                    series_id,
                    f"session {run_id % 7}",
                    name,
                    0.2,
                    0.1,
                    0.0,
                    weights,
                    trees,
                    *network,
                )
            )
    return rows


def production_markers(draw):
    models_by_series = {
        series_id: (name, rmse)
        for _, series_id, name, _, rmse, *_ in table("saved_models")
    }
    unmatched_models = {
        5: ("decision tree", 0.2),
        7: (None, None),
        14: ("CNN", NAN),
        99: ("Random Forest", 0.3),
    }
    return [
        (series_id, *model, BOUNDARY_TIMESTAMPS[0])
        for series_id, model in (models_by_series | unmatched_models).items()
        if series_id % 4
    ]


def predictions(draw):
    names = [*MODEL_NAMES, "ANN", "CNN", "GCN", "ann", "Zeta", "Élan", ""]
    rows = []
    for series_id in SERIES_IDS:
        for session_id in draw.sample(
            ["20260101_030000", "20260102_030000", "20251231_235959"],
            draw.randint(0, 3),
        ):
            actuals = draw.choice(
                [
                    [0.1] * 6,
                    generate_autocorrelated_anomalies(draw, 6),
                    generate_autocorrelated_anomalies(draw, 1),
                ]
            )
            prediction_choices = [
                actuals,
                generate_autocorrelated_anomalies(draw, 6),
                [NAN] * 6,
                [value + 1e-12 for value in actuals],
                [0.3] * 6,
            ]
            for name in draw.sample(names, draw.randint(1, 6)):
                for i, pair in enumerate(zip(actuals, draw.choice(prediction_choices))):
                    if draw.random() < 0.95:
                        values = (
                            draw.choice([value] * 60 + INVALID_VALUES) for value in pair
                        )
                        rows.append((series_id, session_id, name, month(i), *values))
    return rows + draw.choices(rows, k=150)


def training_runs(draw):
    def sample_map_entries(choices_by_key):
        entries = [
            (key, draw.choice(values))
            for key, values in choices_by_key.items()
            if draw.random() < 0.7
        ]
        return None if draw.random() < 0.05 else entries

    rmse_values = [0.2, 0.25, 0.4, 0.5, 0.6, *INVALID_VALUES]
    rows = []
    for run_id in range(300):
        start = draw.choice(BOUNDARY_TIMESTAMPS)
        end = draw.choice(
            [
                None,
                *(
                    start + timedelta(seconds=duration)
                    for duration in (1.25, -7e-6, 300 * 86400)
                ),
            ]
        )
        parent_run_id = draw.choice([None, draw.randrange(330)])
        status = draw.choice(["FINISHED"] * 5 + ["FAILED", "RUNNING"])
        params = sample_map_entries(
            {"max_depth": ["4", "5", None], "learning_rate": ["0.05", "0.050"]}
        )
        metrics = sample_map_entries(
            {"RMSE": rmse_values, "rmse": rmse_values, "best_rmse": rmse_values}
        )
        tags = sample_map_entries(
            {
                "session_id": ["a", "A", "b", "", None],
                "best_model": [*MODEL_NAMES[:2], "", " ", None],
            }
        )
        series_id = draw.choice(SERIES_IDS)
        name = draw.choice(MODEL_NAMES)
        rows.append(
            (
                run_id,
                parent_run_id,
                series_id,
                name,
                status,
                start,
                end,
                params,
                metrics,
                tags,
            )
        )
    return rows


def model_versions(draw):
    rows = []
    stages = ["None", "Staging", "Production", "Production", "Archived"]
    for series_id in SERIES_IDS:
        for name in ("anomaly_model", "Anomaly_Model"):
            n_versions = 67 if series_id == 23 else draw.choice([0, 0, 1, 2, 3, 5])
            for version in draw.sample([*range(1, 70), 999999999], n_versions):
                run_id = draw.choice([None, *draw.sample(range(330), 4)])
                rows.append(
                    (
                        len(rows),
                        series_id,
                        name,
                        str(version),
                        run_id,
                        draw.choice(stages),
                        draw.choice(BOUNDARY_TIMESTAMPS),
                    )
                )
    before_cutoff = BOUNDARY_TIMESTAMPS[5]
    at_cutoff = BOUNDARY_TIMESTAMPS[6]
    releases = {
        41: [
            (2, "Production", before_cutoff),
            (9, "Archived", before_cutoff),
            (10, "Production", at_cutoff),
            (11, "Archived", before_cutoff),
        ],
        42: [
            (1, "Staging", before_cutoff),
            (2, "None", before_cutoff),
            (3, "Archived", at_cutoff),
            (4, "Production", at_cutoff),
        ],
        43: [
            (1, "Production", before_cutoff),
            (2, "Production", at_cutoff),
            (3, "Production", at_cutoff),
        ],
        44: [(1, "Production", at_cutoff), (2, "Production", before_cutoff)],
    }
    for series_id, versions in releases.items():
        for version, stage, created_at in versions:
            run_id = version if version > 1 else None
            rows.append(
                (
                    len(rows),
                    series_id,
                    "anomaly_model",
                    str(version),
                    run_id,
                    stage,
                    created_at,
                )
            )
    return rows


def summary_docs(draw):
    def make_document(**overrides):
        metrics = {
            "b.2 x": {"rmse": 0.3, "mae": 1, "r2": NAN},
            "Decision Tree": {"rmse": 0.3},
            "ANN": {"rmse": "0.1"},
        }
        summary = {"rows": 12, "start_date": "2000-01-01", "end_date": 5}
        defaults = dict(
            summary=summary,
            metrics=metrics,
            best_model_name="Decision Tree",
            noise_scale=0.25,
        )
        return json.dumps(
            defaults | {"available_models": ["ANN", 1, None]} | overrides,
            indent=draw.choice([None, 2]),
        )

    edge_case_name = 'NaN "NaN" \\ é: -Infinity'
    edge_case_rmses = 0.5, 0.5000001, 0, NAN, None, True, [0.1], 1e-7
    invalid_metrics = (
        {},
        [{"Decision Tree": 1}],
        None,
        '{"a": 1}',
        {"Decision Tree": None},
    )
    texts = [
        *(
            make_document(best_model_name=name)
            for name in ("b.2 x", "ANN", "decision tree", None, 1, ["ANN"])
        ),
        *(
            make_document(metrics={"Decision Tree": {"rmse": rmse}})
            for rmse in edge_case_rmses
        ),
        *(make_document(metrics=metrics) for metrics in invalid_metrics),
        make_document(
            metrics={edge_case_name: {"rmse": 0.2}, "1": 3, "": {"rmse": -1}},
            best_model_name=edge_case_name,
            noise_scale=NAN,
        ),
        make_document(
            summary={"rows": 12.5}, available_models="ANN", noise_scale="0.1"
        ),
        make_document(summary={"rows": "12"}, available_models=[], noise_scale=2),
        make_document(summary=[1], Metrics={"other": {"rmse": 0.1}}).replace(
            "0.25", "1e999"
        ),
        f"  {make_document()}\n",
        *(
            make_document() + suffix
            for suffix in (make_document(), " trailing", ', "x"', "]")
        ),
        *(
            make_document()[:-1],
            f"[{make_document()}]",
            make_document().replace('"', "'"),
            "{}",
            "null",
            "3",
            "",
            None,
        ),
    ]
    rows = [
        (series_id, BOUNDARY_TIMESTAMPS[-1], text)
        for series_id, text in enumerate(texts, 1)
    ]
    rows += [
        (
            draw.choice(SERIES_IDS),
            draw.choice(BOUNDARY_TIMESTAMPS[:-1]),
            draw.choice(texts),
        )
        for _ in range(40)
    ]
    rows += [
        (77, BOUNDARY_TIMESTAMPS[0], texts[-1]),
        (77, BOUNDARY_TIMESTAMPS[0], texts[0]),
    ]
    return [(summary_id, *row) for summary_id, row in enumerate(rows)]


def forecast_requests(draw):
    names = [None, "", " ", "random forest", "Random Forest ", *MODEL_NAMES]
    horizons = [None, -1, 0, 1, 5, 13, 300, 301]
    series_ids = [*SERIES_IDS, None, 88, 99]
    rows = [
        (
            request_id,
            *map(draw.choice, (series_ids, BOUNDARY_TIMESTAMPS, horizons, names)),
        )
        for request_id in range(300)
    ]
    return rows + draw.choices(rows, k=40)


def service_calls(draw):
    column_choices = (
        [*SERIES_IDS, 77, None],
        BOUNDARY_TIMESTAMPS,
        ["staging", "production"],
        ["/forecast", "/forecast", "/status", None],
        [200] * 25 + [400, 499, 500, None],
        [20.0, 135.5, 499.0, 500.0] * 6 + [500.1, *INVALID_VALUES],
    )
    rows = [(call_id, *map(draw.choice, column_choices)) for call_id in range(900)]
    five_percent_error_calls = [(500, 501.0)] + [(200, 1.0)] * 19
    called_at = datetime(2025, 3, 9, 2, 30)
    rows += [
        (1000 + i, 1, called_at, "production", "/forecast", *call)
        for i, call in enumerate(five_percent_error_calls)
    ]
    return rows + draw.choices(rows, k=100)


def events(draw):
    timestamps = [*BOUNDARY_TIMESTAMPS, None]
    values = [*range(20), *INVALID_VALUES]
    rows = [
        (draw.randrange(50), draw.choice(timestamps), draw.choice(values))
        for _ in range(300)
    ]
    return rows + [(7, BOUNDARY_TIMESTAMPS[2], 1.5)] * 150


TABLES = {
    "series_catalog": series_catalog,
    "data_files": data_files,
    "temp_matrix": temp_matrix,
    "co2_monthly": co2_monthly,
    "observations": observations,
    "saved_models": saved_models,
    "saved_networks": saved_networks,
    "run_models": run_models,
    "production_markers": production_markers,
    "test_predictions": predictions,
    "training_runs": training_runs,
    "model_versions": model_versions,
    "summary_docs": summary_docs,
    "forecast_requests": forecast_requests,
    "service_calls": service_calls,
    "events": events,
}


def table(name):
    """Generate the rows of the named table with a fixed seed."""
    return TABLES[name](random.Random(f"{name} 0"))


def write_all_tables(data_dir):
    """Write every table in random row order, split across three files."""
    for name, generate_rows in TABLES.items():
        draw = random.Random(f"{name} 0")
        rows = generate_rows(draw)
        draw.shuffle(rows)
        for part in range(3):
            write_input(data_dir, name, rows[part::3])
