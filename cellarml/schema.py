"""Names shared by every job: the measured features and the label."""

# The 11 measured features, in the order every model and export uses
# (index 0 is fixed_acidity, index 10 is alcohol).
FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

LABEL = "quality"

# The four model families a saved model can belong to.
LINEAR = "LinearRegressionModel"
LOGISTIC = "LogisticRegressionModel"
FOREST = "RandomForestModel"
NAIVE_BAYES = "NaiveBayesModel"
FAMILIES = [LINEAR, LOGISTIC, FOREST, NAIVE_BAYES]

# Class ids a forest can predict (0..9).
NUM_CLASSES = 10
