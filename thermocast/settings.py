"""Names, limits and defaults shared by all jobs."""

# Paths of the two input files, relative to each series' folder.
TEMPERATURE_PATH = "data/temperature.csv"
CO2_PATH = "data/co2.csv"
INPUT_PATHS = (TEMPERATURE_PATH, CO2_PATH)

# Month columns of a temperature file, and accepted names for the CO2 value column in order of precedence.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
CO2_VALUE_NAMES = ("monthly_average", "average", "co2")

# Sentinel for missing values in temperature files.
MISSING_MARKER = "***"

# Model features, in the index order used by saved weights and tree nodes.
FEATURES = ("obs_year", "obs_month", "co2", "lag_1", "lag_12")
FEATURE_LABELS = ("year", "month", "co2", "lag_1", "lag_12")

# Offset of each lag feature, in history rows.
LAGS = {"lag_1": 1, "lag_12": 12}
LONGEST_LAG = max(LAGS.values())

# Fraction of each series' modelling rows used for training, and the seed for all random operations.
TRAIN_FRACTION = 0.8
SEED = 42

# Candidate models. Their order breaks ties between equal errors.
LINEAR = "Linear Regression"
DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOSTING = "Gradient Boosting"
DENSE_NET = "ANN"
CONV_NET = "CNN"
GRAPH_NET = "GCN"
CLASSIC_MODELS = (LINEAR, DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)
NEURAL_MODELS = (DENSE_NET, CONV_NET, GRAPH_NET)
ALL_MODELS = CLASSIC_MODELS + NEURAL_MODELS

# Hyperparameters per candidate model. Neural networks take one full-batch step per epoch across all series.
MODEL_HYPERPARAMETERS = {
    LINEAR: {"fit_intercept": True},
    DECISION_TREE: {"max_depth": 5, "random_state": SEED},
    RANDOM_FOREST: {"n_estimators": 200, "random_state": SEED},
    GRADIENT_BOOSTING: {
        "n_estimators": 200,
        "max_depth": 4,
        "learning_rate": 0.05,
        "subsample": 0.9,
        "colsample": 0.9,
        "leaf_l2": 1.0,
        "random_state": SEED,
    },
    **dict.fromkeys(
        NEURAL_MODELS,
        {
            "optimizer": "adam",
            "loss": "mse",
            "learning_rate": 0.02,
            "epochs_max": 100,
            "patience": 20,
            "validation_split": 0.1,
            "random_state": SEED,
        },
    ),
}

# No valid anomaly or CO2 reading is this large. A single fill value would corrupt a shared model for every series.
MAX_PLAUSIBLE_VALUE = 1e6

# Forecast horizons, in months.
MAX_HORIZON = 300
SHORT_HORIZON = 60
SMOKE_HORIZON = 5

# Labels of the two segments of the forecast chart.
HISTORY_SEGMENT = "Historique"
FORECAST_SEGMENT = "Prévision"

# Release gates.
REGISTRY_NAME = "anomaly_model"
RMSE_LIMIT = 0.5
LATENCY_LIMIT_MS = 500.0

# Bucket upper bounds for the service latency histogram.
LATENCY_BUCKETS_MS = (100, 500, 1000)
