"""Column names shared across the library."""

COMPANY = "company_symbol"
DATE = "date"
KEY_COLUMNS = (COMPANY, DATE)

LABEL = "reported_eps"
FILLED_LABEL = "reported_eps_filled"
ESTIMATE = "estimated_eps"
NET_INCOME = "net_income"

STATEMENT_MEASURES = (
    NET_INCOME,
    "sales",
    "average_shares",
    "income_from_continuing_operations",
)
MEASURES = (ESTIMATE, *STATEMENT_MEASURES)

# Measures used for dashboard charts and company comparisons.
METRICS = (NET_INCOME, "average_shares", "income_from_continuing_operations")

# Numeric model inputs, in feature vector order.
FEATURES = (
    "date_ts",
    *MEASURES,
    "lag_eps",
    "lag_netinc",
    "eps_growth",
    "inc_growth",
    "eps_surprise",
    "year",
    "quarter",
)

# Maps label-derived features to their prior-period replacements, which avoid target leakage.
PRIOR_FEATURES = {
    "eps_growth": "prior_eps_growth",
    "eps_surprise": "prior_eps_surprise",
}
LEAK_FREE_FEATURES = tuple(PRIOR_FEATURES.get(name, name) for name in FEATURES)

# Raw model output, the published (rounded) prediction, and the published prediction's residual.
PREDICTION = "prediction"
PREDICTED_EPS = "predicted_eps"
DIFFERENCE = "difference"

OBSERVATION_COLUMNS = (*KEY_COLUMNS, LABEL, *MEASURES)
PANEL_COLUMNS = (*OBSERVATION_COLUMNS, FILLED_LABEL)
REPORT_VALUES = (LABEL, *MEASURES, PREDICTED_EPS, DIFFERENCE)
REPORT_COLUMNS = (*KEY_COLUMNS, *REPORT_VALUES)

# Sort key for versions of a feed row; the latest version sorts last.
VERSION_COLUMNS = ("filed_at", "row_id")

EPS_FEED = "eps_history"
INCOME_FEED = "income_statement"

# Maps source column names in the feeds to the library's canonical names.
CANONICAL_NAMES = {"act_symbol": COMPANY, "reported": LABEL, "estimate": ESTIMATE}
