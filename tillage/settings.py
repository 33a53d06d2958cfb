"""Fixed values of the loan form, the decision rules and the farm score.

Everything here is plain data so that callers can pass their own variants to
the operators that take them as parameters.
"""

from __future__ import annotations

# The eleven approval-model inputs in the model's fixed input order.
APPLICATION_FEATURES = (
    "education",
    "self_employed",
    "no_of_dependents",
    "income_annum",
    "loan_amount",
    "loan_term",
    "cibil_score",
    "residential_assets_value",
    "commercial_assets_value",
    "luxury_assets_value",
    "bank_asset_value",
)

# The eleven form fields as they arrive (employment is text, encoded later).
FORM_FIELDS = (
    "education",
    "employment",
    "no_of_dependents",
    "income_annum",
    "loan_amount",
    "loan_term",
    "cibil_score",
    "residential_assets_value",
    "commercial_assets_value",
    "luxury_assets_value",
    "bank_asset_value",
)

# Default value the application form shows for each field.
FORM_DEFAULTS = {
    "education": "Graduate",
    "employment": "Salaried",
    "no_of_dependents": 2,
    "income_annum": 5_000_000,
    "loan_amount": 10_000_000,
    "loan_term": 12,
    "cibil_score": 700,
    "residential_assets_value": 5_000_000,
    "commercial_assets_value": 0,
    "luxury_assets_value": 0,
    "bank_asset_value": 0,
}

# Inclusive numeric bounds of the form fields.
FORM_RANGES = {
    "no_of_dependents": (0, 10),
    "income_annum": (100_000, 100_000_000),
    "loan_amount": (100_000, 100_000_000),
    "cibil_score": (300, 900),
    "residential_assets_value": (0, 100_000_000),
    "commercial_assets_value": (0, 100_000_000),
    "luxury_assets_value": (0, 50_000_000),
    "bank_asset_value": (0, 50_000_000),
}

# Loan terms (months) the form offers.
LOAN_TERMS = (6, 12, 24, 36, 60, 84, 120, 180, 240, 360)

# Accepted category spellings after trimming, lower-casing and reading "-" as " ".
EDUCATION_VALUES = ("graduate", "not graduate")
EMPLOYMENT_VALUES = ("salaried", "self employed")

# Rejection rule thresholds (all strict).
MIN_CREDIT_SCORE = 650
MAX_LOAN_TO_INCOME = 3.0
MIN_INCOME = 2_000_000
# Approval confidence above which an approval is strong.
STRONG_CONFIDENCE = 0.9
# Score above which a strong approval's credit is called excellent.
EXCELLENT_SCORE = 750
# Ratio reported when income is zero or negative.
NO_INCOME_RATIO = 999.0

# Rule codes in rule order, with the action each one recommends.
RULE_ACTIONS = {
    "LOW_CREDIT_SCORE": "Improve credit score above 650",
    "HIGH_LOAN_TO_INCOME": "Reduce loan amount or increase income",
    "LOW_INCOME": "Apply for smaller amount",
}
GENERIC_REASON = "MULTIPLE_FACTORS"
# Actions given when no single rule explains a rejection.
GENERIC_ACTIONS = (
    "Improve financial profile",
    "Get co-signer",
    "Apply for smaller amount",
)
MAX_ACTIONS = 3

# The five farm metrics, in silver column order.
# The form offers loans in multiples of this amount.
LOAN_STEP = 100_000

FARM_METRICS = ("crop_yield", "farm_size", "rainfall", "soil_quality", "fertilizer_usage")

# Component score column of each metric.
COMPONENT_NAMES = {
    "crop_yield": "yield_score",
    "soil_quality": "soil_score",
    "rainfall": "rainfall_score",
    "fertilizer_usage": "fertilizer_score",
    "farm_size": "size_score",
}

# Composite weights, summed in this order.
SCORE_WEIGHTS = (
    ("crop_yield", 0.30),
    ("soil_quality", 0.25),
    ("rainfall", 0.20),
    ("fertilizer_usage", 0.15),
    ("farm_size", 0.10),
)
COMPOSITE_SCALE = 1_000_000

# Metrics a farmer can change, for the action plan.
CHANGEABLE_METRICS = ("crop_yield", "soil_quality", "fertilizer_usage")
# Raising one of them by r costs this times r * r: each further unit is dearer.
RAISE_COSTS = {"crop_yield": 1, "soil_quality": 2500, "fertilizer_usage": 60}

# Synthetic agri credit score: range and skew-normal design target.
SCORE_LOW = 300
SCORE_HIGH = 900
SCORE_BAND = 50
SCORE_MEAN = 725.0
SCORE_SD = 75.0
SCORE_SHAPE = -4.0

# Inputs of the default model, in order.
DEFAULT_FEATURES = FARM_METRICS + ("synthetic_agri_cibil",)

# Rows with key mod HOLDOUT_MODULUS == 0 are held out of training.
HOLDOUT_MODULUS = 7
