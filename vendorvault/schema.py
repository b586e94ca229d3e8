"""Column names, types and fixed dates of the vendor warehouse.

Raw layers keep the sender's lower-case column names and text values. Cleansed
layers use upper-case names and real types. The history adds a surrogate key
and a closed validity interval to each cleansed vendor row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 13 vendor columns in the sender's standard order.
RAW_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "contact_name",
    "contact_email",
    "phone",
    "city",
    "state",
    "country",
    "contract_start",
    "contract_end",
    "total_orders",
    "projected_amount",
    "rating",
]

VENDOR_COLUMNS = [c.upper() for c in RAW_COLUMNS]

# Cleansed type of each vendor column.
VENDOR_TYPES = {
    "VENDOR_ID": T.IntegerType(),
    "VENDOR_NAME": T.StringType(),
    "CONTACT_NAME": T.StringType(),
    "CONTACT_EMAIL": T.StringType(),
    "PHONE": T.StringType(),
    "CITY": T.StringType(),
    "STATE": T.StringType(),
    "COUNTRY": T.StringType(),
    "CONTRACT_START": T.DateType(),
    "CONTRACT_END": T.DateType(),
    "TOTAL_ORDERS": T.IntegerType(),
    "PROJECTED_AMOUNT": T.DoubleType(),
    "RATING": T.DoubleType(),
}

# A new history version starts when one of these changes.
TRACKED_COLUMNS = [
    "VENDOR_NAME",
    "CONTACT_NAME",
    "CONTACT_EMAIL",
    "PHONE",
    "CITY",
    "STATE",
    "COUNTRY",
]

HISTORY_COLUMNS = ["VENDOR_SK"] + VENDOR_COLUMNS + ["START_DATE", "END_DATE", "IS_CURRENT"]

HISTORY_SCHEMA = T.StructType(
    [T.StructField("VENDOR_SK", T.LongType())]
    + [T.StructField(c, VENDOR_TYPES[c]) for c in VENDOR_COLUMNS]
    + [
        T.StructField("START_DATE", T.DateType()),
        T.StructField("END_DATE", T.DateType()),
        T.StructField("IS_CURRENT", T.IntegerType()),
    ]
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Validity dates: seeded versions start on SEED_START, open versions end on OPEN_END.
SEED_START = dt.date(1999, 12, 9)
OPEN_END = dt.date(9999, 12, 31)

LOCATION_COLUMNS = ["CITY", "STATE", "COUNTRY"]
