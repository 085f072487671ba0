"""Key and label column names shared by all tables."""

SESSION = "session_id"
USER = "user_id_hashed"
PRODUCT = "content_id_hashed"
TERM = "search_term_normalized"
PAIR = (USER, PRODUCT)

HOUR = "ts_hour"
DAY = "ts_date"
LAST_SEEN = "last_seen"

# Uniquely identifies an impression, even among duplicate rows.
ROW_ID = "row_id"

# The source table of an impression.
SIDE = "side"
TRAIN = "train"
TEST = "test"
SIDES = (TRAIN, TEST)

# Which split of the training sessions a row belongs to.
SPLIT = "split"
FIT = "fit"
VALIDATION = "validation"

# Maps each training objective to its binary label column.
OBJECTIVE_LABELS = {
    "click": "clicked",
    "order": "ordered",
    "cart": "added_to_cart",
    "fav": "added_to_fav",
}
OBJECTIVES = tuple(OBJECTIVE_LABELS)
LABELS = tuple(OBJECTIVE_LABELS.values())

FINAL_SCORE = "final_score"
PREDICTION = "prediction"


def score_column(objective: str) -> str:
    """Return the name of the score column for an objective."""
    return f"{objective}_score"
