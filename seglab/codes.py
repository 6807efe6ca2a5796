"""Code lists and names the features are defined by.

The values are the literal codes and Korean display names used by the source
systems; they must match exactly (no trimming or case folding).
"""

# App membership that counts: subscriber organisation and member statuses.
APP_SUBSCRIBER_TYPE = "M"
APP_MEMBER_STATUSES = ("1", "3")

# Menu names that mean "no name" besides a real null.
NULL_MENU_NAME = "NULL"

# Menu display names counted by the app-activity features:
# lounge home, book-club mall search results, AI reading coaching.
MENU_LOUNGE_HOME = "라운지 홈"
MENU_SEARCH_RESULTS = "북클럽몰>검색결과 상품 목록"
MENU_AI_READING_COACHING = "AI독서코칭"

# Parameter key holding the product number in app menu parameters.
PRODUCT_PARAM_PREFIX = "prdMstCd="

# Reading-platform actions: clicks (ebook read-along, video view) and
# completions (ebook read end, video end).
CLICK_ACTIONS = ("RMS_EB_RA", "RMS_MO_DVS")
COMPLETION_ACTIONS = ("RMS_EB_RE", "RMS_MO_RE")
READING_ACTIONS = ("RMS_EB_RA", "RMS_EB_RE", "RMS_MO_DVS", "RMS_MO_RE")

# Media formats of reading events that count.
READING_MEDIA_FORMATS = ("PDFC", "PDF", "CT", "MP3", "MP3T", "APPB", "ZIP", "MP4A", "MP4C")

# Content types and their rate columns.
CONTENT_TYPE_COLUMNS = (("video_count", "VIDEO"), ("ebook_count", "EBOOK"), ("pbook_count", "PBOOK"))

# Subject areas (Korean) and their rate columns: language, society and
# history, encyclopedia, mathematics and science, culture and art.
SUBJECT_COLUMNS = (
    ("lang", "언어"),
    ("social_history", "사회역사"),
    ("encyclopedia", "백과종합"),
    ("math_science", "수리과학"),
    ("culture_art", "문화예술"),
)

# Contracts that make a customer an eligible parent.
ELIGIBLE_CONTRACT_STATUSES = ("1", "3", "4", "6")
ELIGIBLE_ORG_CODE = "2000"

# Trailing windows, in months.
PURCHASE_WINDOW_MONTHS = 24
RECENT_PURCHASE_MONTHS = 12
APP_WINDOW_MONTHS = 24
READING_WINDOW_MONTHS = 5

# A fixed reading period earlier outputs were restricted to.
FIXED_READING_RANGE = ("2023-02-12", "2024-08-12")

# Labelled profile files and sampling.
PARENT_FILE_PREFIX = "parents_"
CHILD_FILE_PREFIX = "child_"
LABELLED_FILE_SUFFIX = ".csv"
SAMPLE_SIZE = 5000
SAMPLE_SEED = 42

# Features: parent assignment (8), parent map (13), child (10).
PARENT_ASSIGN_FEATURES = (
    "recent_purchase_in_months",
    "total_purchase_count",
    "total_purchase_amount",
    "purchase_freque_last_6_months",
    "purchase_cost_last_6_months",
    "total_series_count",
    "remain_point",
    "age",
)
APP_FEATURES = (
    "months_since_last_visit",
    "lounge_home_visit_count",
    "search_count_total",
    "mtrl_search_count",
    "ai_reading_coaching_total",
)
PARENT_MAP_FEATURES = PARENT_ASSIGN_FEATURES + APP_FEATURES
CHILD_FEATURES = (
    "age",
    "ct_click",
    "ct_completed",
    "video_count",
    "ebook_count",
    "lang",
    "social_history",
    "encyclopedia",
    "math_science",
    "culture_art",
)
CHILD_ONLY_FEATURES = tuple(f for f in CHILD_FEATURES if f != "age")
