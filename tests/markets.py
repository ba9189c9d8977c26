"""Generate small random markets with low-cardinality keys and many nulls, duplicates and ties.

All names, addresses and malformed records are synthetic test data.
"""

import random
from datetime import date, timedelta

from hearthlake.request_log import PAYLOAD_COLUMNS
from hearthlake.schema import BASE_TABLES
from tests.support import LOG_START

_NEIGHBORHOOD_NAMES = [
    "Oak Park",
    "North Oak Park",
    "OAK PARK",
    "Élm (Old)",
    "A_B",
    "Bay%Side",
    "100\\% Hill",
    "Ash\\ford",
    "Fen ",
    "Öz",
    "Ridge",
    "Lower Ridge Crossing",
    "x",
]
_PLACES = [
    *_NEIGHBORHOOD_NAMES,
    "a-b",
    "bay by the side",
    "100% hill",
    "Ashford",
    "ÉLM (OLD)",
    "Nowhere",
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    'say "hi", then',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " pad ",
    "Zoë",
]
_AMOUNTS = [
    0.0,
    -0.0,
    99.99,
    100.005,
    399999.99,
    400000.0,
    500000.0,
    600000.0,
    600000.01,
    912345.67,
]
_STATUSES = ["available"] * 4 + ["sold"] * 4 + ["Sold", ""]
_TABLE_SIZES = {
    "agents": 14,
    "neighborhoods": 14,
    "buyers": 20,
    "homes": 30,
    "sellers": 25,
    "listings": 40,
    "schools": 20,
    "inspections": 50,
    "mortgages": 30,
    "sale_transactions": 20,
    "favorites": 90,
}
_PARENT_TABLE_BY_KEY = {
    "agent_id": "agents",
    "new_agent_id": "agents",
    "neighborhood_id": "neighborhoods",
    "preferred_neighborhood_id": "neighborhoods",
    "buyer_id": "buyers",
    "property_id": "homes",
    "listing_id": "listings",
    "seller_id": "sellers",
    "school_id": "schools",
}
_KIND_WEIGHTS = {
    "sale": 8,
    "financed_sale": 4,
    "add_property": 8,
    "import_property": 12,
    "put_listing": 30,
    "reassign_agent": 5,
    "add_neighborhood": 6,
    "delete_property": 4,
    "delete_buyer": 2,
    "delete_neighborhood": 4,
}


def generate_market(seed: int, requests: int = 300) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {table_name: _table(rng, table_name) for table_name in BASE_TABLES}
    change_requests = [
        _generate_request(rng, request_number)
        for request_number in range(1, requests + 1)
    ]
    change_requests += rng.sample(change_requests, requests // 10)
    rng.shuffle(change_requests)
    return tables | {"change_requests": change_requests}


def _table(rng: random.Random, table_name: str) -> list[dict]:
    table = BASE_TABLES[table_name]
    rows = [
        {column: _value(rng, column) for column in table.columns}
        for _ in range(_TABLE_SIZES[table_name])
    ]
    if table_name not in ("sellers", "schools", "favorites"):
        for row_number, row in enumerate(rows, start=1):
            row[table.key[0]] = (
                2 * row_number if table_name == "mortgages" else row_number
            )
    if table_name in ("sellers", "schools", "favorites", "inspections"):
        rows += rng.sample(rows, 4)
    return rows


def _generate_request(rng: random.Random, request_number: int) -> dict:
    (kind,) = rng.choices(list(_KIND_WEIGHTS), list(_KIND_WEIGHTS.values()))
    payload = {column: _value(rng, column) for column in PAYLOAD_COLUMNS[kind]}
    if kind == "reassign_agent" and rng.random() < 0.5:
        payload["new_agent_id"] = payload["agent_id"]
    return {
        "request_seq": 10 * request_number,
        "requested_at": LOG_START + timedelta(minutes=20 * request_number),
        "batch_id": request_number // 12,
        "kind": kind,
        **payload,
    }


def _value(rng: random.Random, column: str):
    if rng.random() < (0.4 if column == "neighborhood_id" else 0.08):
        return None
    if column in _PARENT_TABLE_BY_KEY:
        return rng.randint(1, int(_TABLE_SIZES[_PARENT_TABLE_BY_KEY[column]] * 1.25))
    if column.endswith("_date"):
        return date(2023, 12, 19) + timedelta(
            days=rng.choice([-400, -1, 0, 1, 45, 380, 518, 600])
        )
    if column in ("price", "budget", "amount", "loan_amount"):
        return rng.choice(_AMOUNTS)
    if column in ("area_sqft", "interest_rate", "air_quality_index", "crime_float"):
        return rng.choice([0.0, 3.5, 7.25, 20.0])
    if column in ("school_rating", "rating", "bedrooms", "bathrooms", "term_years"):
        return rng.choice([0, 1, 3, 8, 9, 10, 11])
    if column == "address":
        return ", ".join(
            [
                rng.choice(_EDGE_CASE_STRINGS[:4]),
                *rng.sample(_PLACES, rng.randint(0, 2)),
            ]
        )
    if column == "csv_line":
        return _generate_csv_line(rng)
    if column == "email":
        return f"user{rng.randint(1, 60)}@example.com"
    return rng.choice(
        {"name": _NEIGHBORHOOD_NAMES, "status": _STATUSES}.get(
            column, _EDGE_CASE_STRINGS
        )
    )


def _generate_csv_line(rng: random.Random) -> str:
    address = '"' + rng.choice(_EDGE_CASE_STRINGS).replace('"', '""') + '"'
    property_id, agent_id = (
        str(_value(rng, column) or "") for column in ("property_id", "agent_id")
    )
    fields = [
        property_id,
        address,
        rng.choice(["", " 4.5e5 ", '"12.5"']),
        "+3",
        "2",
        "900",
        agent_id,
    ]
    if rng.random() < 0.3:
        malformed_values = [
            'a"b',
            '"open',
            "x,y",
            '""',
            "1e999",
            "2.5",
            "3000000000",
            "NaN",
            "1\n",
            "٣",
        ]
        fields[rng.randrange(7)] = rng.choice(malformed_values)
    return ",".join(fields)
