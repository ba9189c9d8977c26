"""Reference implementation of the business rules: processes requests sequentially in memory."""

import copy
import math
import re
from collections import Counter

from hearthlake.schema import BASE_TABLES, CASCADE, FOREIGN_KEYS, HOME_RECORD


def address_contains_name(name: str | None, address: str | None) -> bool:
    if name is None or address is None:
        return False
    text, offsets = address.lower(), {0}
    if not re.search(r"[%_\\]", name):
        return name.lower() in text
    for token in re.findall(r"\\.|.", f"%{name.lower()}%", re.DOTALL):
        if token == "%":
            offsets = offsets and set(range(min(offsets), len(text) + 1))
        else:
            offsets = {
                i + 1
                for i in offsets
                if i < len(text) and (token == "_" or text[i] == token[-1])
            }
    return len(text) in offsets


def parse_home(line: str | None) -> dict | str:
    """Parse a CSV feed record into a row, or return the rejection reason if it is invalid."""
    match = re.fullmatch(",".join([r'("(?:[^"]|"")*"|[^,"\r\n]*)'] * 7), line or "")
    if not match:
        return "malformed"
    home = {}
    for (column, dtype), raw in zip(HOME_RECORD.types.items(), match.groups()):
        text = raw[1:-1].replace('""', '"') if raw.startswith('"') else raw or None
        home[column] = (
            text if text is None or dtype == "string" else _parse_number(text, dtype)
        )
        if text is not None and home[column] is None:
            return "bad_number"
    return "null_id" if home["property_id"] is None else home


def _parse_number(text: str, dtype: str) -> float | int | None:
    if dtype == "double":
        well_formed = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if well_formed and math.isfinite(float(text)) else None
    limit = 2**63 if dtype == "bigint" else 2**31
    well_formed = re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
    return int(text) if well_formed and -limit <= int(text) < limit else None


class Office:
    """In-memory reference model that applies change requests to a copy of the tables."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = copy.deepcopy(tables) | {"transaction_audit": []}
        self.outcomes: dict[int, str] = {}
        self.homes_moved: Counter = Counter()
        self.handovers_per_home: Counter = Counter()
        self.last_put: dict[int, int] = {}
        self.last_audit = 0

    def serve(self, *kinds: str) -> "Office":
        """Process logged requests of the given kinds (default: all) in sequence order."""
        requests_by_seq = {
            request["request_seq"]: request
            for request in self.tables["change_requests"]
        }
        requests = [
            r
            for _, r in sorted(requests_by_seq.items())
            if not kinds or r["kind"] in kinds
        ]
        self.home_of = {
            row["listing_id"]: row["property_id"] for row in self.tables["listings"]
        }
        self.last_sale = _get_max_value(
            self.tables["sale_transactions"], "transaction_id"
        )
        homes = list(self.tables["homes"])
        listings = list(self.tables["listings"])
        if not kinds:
            parsed = (
                parse_home(r["csv_line"])
                for r in requests
                if r["kind"] == "import_property"
            )
            homes += listings + [home for home in parsed if isinstance(home, dict)]
            listings += [r for r in requests if r["kind"] == "put_listing"]
        self.last_home = _get_max_value(homes, "property_id")
        self.last_listing = _get_max_value(listings, "listing_id")
        for request in requests:
            self.outcomes[request["request_seq"]] = getattr(self, request["kind"])(
                request
            )
        return self

    def find(self, table: str, **values) -> list[dict]:
        rows = [] if None in values.values() else self.tables[table]
        for column, value in values.items():
            rows = [row for row in rows if row[column] == value]
        return rows

    def insert(self, table: str, values: dict) -> None:
        self.tables[table].append(
            {c: values.get(c) for c in BASE_TABLES[table].columns}
        )

    def dangles(self, table: str, request: dict) -> bool:
        (key,) = BASE_TABLES[table].key
        return request[key] is not None and not self.find(table, **{key: request[key]})

    def delete(self, table: str, request: dict) -> bool:
        (key,) = BASE_TABLES[table].key
        target_id = request[key]
        if not self.find(table, **{key: target_id}):
            return False
        self.tables[table] = [
            row for row in self.tables[table] if row[key] != target_id
        ]
        for fk in (fk for fk in FOREIGN_KEYS if fk.parent == table):
            children = self.tables[fk.table]
            if fk.on_delete == CASCADE:
                children[:] = [row for row in children if row[fk.column] != target_id]
            for child in self.find(fk.table, **{fk.column: target_id}):
                child[fk.column] = None
        return True

    def detect(self, address: str | None) -> int | None:
        matches = [
            n
            for n in self.tables["neighborhoods"]
            if address_contains_name(n["name"], address)
        ]
        return min(
            ((-len(n["name"]), n["neighborhood_id"]) for n in matches),
            default=(0, None),
        )[1]

    def sale(self, request: dict) -> str:
        outcome = self._book(request, request["interest_rate"], request["term_years"])
        if outcome == "accepted":
            for listing in self.find("listings", property_id=request["property_id"]):
                listing["status"] = "sold"
        return outcome

    def financed_sale(self, request: dict) -> str:
        return self._book(request, None, None)

    def _book(
        self, request: dict, interest_rate: float | None, term_years: int | None
    ) -> str:
        self.last_sale += 1
        self.last_audit += 1
        if self.dangles("buyers", request):
            return "unknown_buyer"
        if self.dangles("homes", request):
            return "unknown_property"
        if self.find("mortgages", mortgage_id=self.last_sale):
            return "mortgage_id_taken"
        amount = request["amount"]
        property_id = request["property_id"]
        requested_at = request["requested_at"]
        sale_record = request | {
            "transaction_id": self.last_sale,
            "sale_date": requested_at.date(),
            "mortgage_id": self.last_sale,
            "loan_amount": None if amount is None else 0.8 * amount,
            "interest_rate": 4.5 if interest_rate is None else interest_rate,
            "term_years": 30 if term_years is None else term_years,
        }
        self.insert("sale_transactions", sale_record)
        self.insert("mortgages", sale_record)
        note = (
            f"Sale recorded for property {'' if property_id is None else property_id}"
        )
        self.tables["transaction_audit"].append(
            {
                "id": self.last_audit,
                "tx_id": self.last_sale,
                "note": note,
                "logged_at": requested_at,
            }
        )
        return "accepted"

    def add_property(self, request: dict) -> str:
        if not self.find("agents", agent_id=request["agent_id"]):
            return "unknown_agent"
        if self.dangles("neighborhoods", request):
            return "unknown_neighborhood"
        self.last_home += 1
        self.last_listing += 1
        new_row = request | {
            "property_id": self.last_home,
            "listing_id": self.last_listing,
        }
        if new_row["neighborhood_id"] is None:
            new_row["neighborhood_id"] = self.detect(new_row["address"])
        new_row["listing_date"] = (
            new_row["listing_date"] or new_row["requested_at"].date()
        )
        self.insert("homes", new_row)
        self.insert("listings", new_row | {"status": "available"})
        return "accepted"

    def import_property(self, request: dict) -> str:
        home = parse_home(request["csv_line"])
        if isinstance(home, str):
            return home
        if self.dangles("agents", home):
            return "unknown_agent"
        for row in self.find("homes", property_id=home["property_id"]):
            row.update(home)
            return "updated"
        self.insert("homes", home)
        return "inserted"

    def put_listing(self, request: dict) -> str:
        listing_id = request["listing_id"]
        status = request["status"]
        if listing_id is None:
            return "null_id"
        new_row = request | {
            "property_id": self.home_of.setdefault(listing_id, request["property_id"])
        }
        if status not in (None, "available", "sold"):
            return "bad_status"
        active_listings = self.find(
            "listings", property_id=new_row["property_id"], status="available"
        )
        if status == "available" and any(
            row["listing_id"] != listing_id for row in active_listings
        ):
            return "second_active"
        existing_rows = self.find("listings", listing_id=listing_id)
        if not existing_rows and self.dangles("homes", new_row):
            return "unknown_property"
        self.last_put[listing_id] = request["request_seq"]
        for row in existing_rows:
            row.update(listing_date=new_row["listing_date"], status=status)
            return "updated"
        self.insert("listings", new_row)
        return "inserted"

    def move_listings(self) -> list[tuple]:
        """Upsert listings, allowing property_id to change, and return a report row per request."""
        requests_by_seq = {
            r["request_seq"]: r
            for r in self.find("change_requests", kind="put_listing")
        }
        report = []
        for seq, request in sorted(requests_by_seq.items()):
            (existing,) = self.find("listings", listing_id=request["listing_id"]) or [
                {}
            ]
            fields = (
                seq,
                request["listing_id"],
                request["property_id"],
                existing.get("property_id"),
            )
            self.outcomes[seq] = self._move_listing(request, existing)
            report.append((*fields, self.outcomes[seq]))
        return report

    def _move_listing(self, request: dict, existing: dict) -> str:
        property_id = request["property_id"]
        status = request["status"]
        if request["listing_id"] is None:
            return "null_id"
        if status not in (None, "available", "sold"):
            return "bad_status"
        active_listings = self.find(
            "listings", property_id=property_id, status="available"
        )
        if status == "available" and any(
            row is not existing for row in active_listings
        ):
            return "second_active"
        same_property = existing and existing["property_id"] == property_id
        if self.dangles("homes", request) and not same_property:
            return "unknown_property"
        if not existing:
            self.insert("listings", request)
            return "inserted"
        existing.update(
            property_id=property_id, listing_date=request["listing_date"], status=status
        )
        return "updated" if same_property else "moved"

    def reassign_agent(self, request: dict) -> str:
        old_agent_id = request["agent_id"]
        new_agent_id = request["new_agent_id"]
        if not self.find("agents", agent_id=new_agent_id):
            return "unknown_replacement"
        homes = self.find("homes", agent_id=old_agent_id)
        if old_agent_id == new_agent_id:
            listed_ids = {
                row["property_id"] for row in self.find("listings", status="available")
            }
            if any(home["property_id"] in listed_ids for home in homes):
                return "active_listings"
        for home in homes:
            home["agent_id"] = new_agent_id
            self.handovers_per_home[home["property_id"]] += 1
        self.homes_moved[request["request_seq"]] = len(homes)
        self.delete("agents", request)
        return "accepted"

    def add_neighborhood(self, request: dict) -> str:
        if request["neighborhood_id"] is None:
            return "null_id"
        if request["school_rating"] not in (None, *range(1, 11)):
            return "bad_rating"
        if self.find("neighborhoods", neighborhood_id=request["neighborhood_id"]):
            return "duplicate_id"
        self.insert("neighborhoods", request)
        return "inserted"

    def delete_property(self, request: dict) -> str:
        return "deleted" if self.delete("homes", request) else "unknown_property"

    def delete_buyer(self, request: dict) -> str:
        return "deleted" if self.delete("buyers", request) else "unknown_buyer"

    def delete_neighborhood(self, request: dict) -> str:
        return (
            "deleted"
            if self.delete("neighborhoods", request)
            else "unknown_neighborhood"
        )

    @property
    def rejected(self) -> list[tuple[int, str]]:
        successful = ("accepted", "inserted", "updated", "moved", "deleted")
        return [
            (seq, outcome)
            for seq, outcome in self.outcomes.items()
            if outcome not in successful
        ]


def _get_max_value(rows: list[dict], column: str) -> int:
    return max((row[column] for row in rows if row[column] is not None), default=0)
