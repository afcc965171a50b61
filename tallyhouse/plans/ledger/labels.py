"""Categorical labels used in sales sheets. Matching is exact and case-sensitive."""

# Payment statuses.
PAID = "ОПЛАЧЕНО"
OVERDUE = "ПРОСРОЧЕНО"
INTERNAL = "ВНУТРЕННИЙ"
IN_PROGRESS = "В РАБОТЕ"
AT_SIGNING = "НА ПОДПИСАНИИ"

# Deal types.
NEW = "новая"
ONGOING = "текущая"

# Document states: which form of the contract has been received.
ORIGINAL = "оригинал"
SCAN = "скан"
NO_DOCUMENT = "нет"

# Expected values for each label column.
KNOWN_LABELS = {
    "status": (PAID, OVERDUE, INTERNAL, IN_PROGRESS, AT_SIGNING),
    "new_current": (NEW, ONGOING),
    "document_state": (ORIGINAL, SCAN, NO_DOCUMENT),
}
