"""Constants of the two workflows this library reproduces.

``v1`` is the small GLM workflow (four imputed numeric features); ``v2`` is
the tuned-model workflow (fourteen derived columns, four recipes). Values
here must stay exactly as written: the feature codes and title groups decide
which numbers the models see.
"""

# v1 sex code: exactly "male" -> 1, exactly "female" -> 0, anything else missing.
V1_SEX_CODES = {"male": 1.0, "female": 0.0}

# v2 sex code: exactly "male" -> 0, everything else (null included) -> 1.
V2_SEX_CODES = {"male": 0.0}
V2_SEX_DEFAULT = 1.0

# Port of embarkation code: Q -> 0, S -> 1, anything else (null included) -> 2.
PORT_CODES = {"Q": 0.0, "S": 1.0}
PORT_DEFAULT = 2.0

# Title taken from a name: group 1 of the first match, lower-cased; "rare" when none.
TITLE_PATTERN = r"([^ ]+)[.]"
TITLE_MISSING = "rare"

# Title groups: extracted (lower-case) titles mapped to the group they join.
TITLE_GROUPS = {
    "mme": ["mme", "mrs"],
    "ms": ["miss", "mlle", "ms"],
    "rare": ["dr", "rev", "lady", "jonkheer", "capt", "col", "countess", "don", "sir", "major"],
}

# Numeric code of each title group; any other group gets TITLE_CODE_DEFAULT.
TITLE_CODES = {"rare": 0.0, "ms": 1.0, "master": 2.0, "mme": 3.0, "mr": 4.0}
TITLE_CODE_DEFAULT = 0.0

# v1 feature columns (after encoding) and the label.
V1_FEATURES = ["Pclass", "Sex", "Age", "Fare"]
V1_LABEL = "Survived"

# v2: numeric columns whose nulls become 0.0 before features are derived.
V2_ZERO_FILL = ["Pclass", "Age", "SibSp", "Parch", "Fare"]

# v2 feature vectors: slot order is part of each recipe.
VECTOR_LOGISTIC = ["pclass", "sex", "age", "embarkedClass"]
VECTOR_GBT = ["pclass", "sex", "age", "numberOfCabin", "embarkedClass", "isAlone", "title"]
VECTOR_MLP = ["pclass", "sex", "age", "isAlone", "numberOfCabin", "embarkedClass", "title"]
# Stacked model input: hard votes in this order.
VECTOR_STACK_RECIPES = ["MLP", "GBT", "Logistic"]

# Split of labelled rows: 70% train by key hash with this seed.
SPLIT_SEED = 42
SPLIT_TRAIN_PERCENT = 70

# Inner validation split of the tuner.
TUNING_TRAIN_RATIO = 0.8

# Threshold used to turn scores into classes.
CLASS_THRESHOLD = 0.5
