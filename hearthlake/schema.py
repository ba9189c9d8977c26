"""Schemas and constraints for the property-market tables.

Parquet does not enforce these constraints. The data quality jobs report violations, and the
loader and change jobs reject invalid rows.
"""

from dataclasses import dataclass

AVAILABLE = "available"
SOLD = "sold"

# Standard mortgage terms: loan-to-value ratio, annual interest rate in percent, and duration.
LOAN_TO_VALUE_RATIO = 0.8
STANDARD_INTEREST_RATE = 4.5
STANDARD_TERM_YEARS = 30

CASCADE = "cascade"
SET_NULL = "set null"


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_width`` columns are its primary key."""

    name: str
    ddl: str
    key_width: int = 1
    unique: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``table.column`` is null or references a primary key of ``parent``."""

    table: str
    column: str
    parent: str
    on_delete: str


@dataclass(frozen=True)
class Domain:
    """A constraint that ``table.column`` is null or one of the ``allowed`` values."""

    table: str
    column: str
    allowed: tuple


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# Column order matches the CSV exports. Parent tables are listed before their children.
BASE_TABLES = _index_by_name(
    Table(
        "agents",
        "agent_id bigint, name string, email string, phone string, agency_name string",
        unique=("email",),
    ),
    Table(
        "neighborhoods",
        "neighborhood_id bigint, name string, school_rating int, air_quality_index double, "
        "crime_float double",
    ),
    Table(
        "buyers",
        "buyer_id bigint, name string, email string, budget double, "
        "preferred_neighborhood_id bigint",
        unique=("email",),
    ),
    Table(
        "homes",
        "property_id bigint, address string, price double, bedrooms int, bathrooms int, "
        "area_sqft double, agent_id bigint, neighborhood_id bigint",
    ),
    Table(
        "sellers",
        "seller_id bigint, name string, email string, property_id bigint",
        unique=("email", "property_id"),
    ),
    Table(
        "listings",
        "listing_id bigint, property_id bigint, listing_date date, status string",
    ),
    Table(
        "schools", "school_id bigint, name string, rating int, neighborhood_id bigint"
    ),
    Table(
        "inspections",
        "inspection_id bigint, property_id bigint, buyer_id bigint, inspection_date date, "
        "feedback string",
    ),
    Table(
        "mortgages",
        "mortgage_id bigint, buyer_id bigint, property_id bigint, loan_amount double, "
        "interest_rate double, term_years int",
    ),
    Table(
        "sale_transactions",
        "transaction_id bigint, buyer_id bigint, property_id bigint, amount double, "
        "sale_date date",
    ),
    Table("favorites", "buyer_id bigint, property_id bigint", key_width=2),
)

# Home records in exports and feeds omit the neighborhood, which is derived from the address.
HOME_RECORD = Table(
    "homes", BASE_TABLES["homes"].ddl.removesuffix(", neighborhood_id bigint")
)

AUDIT = Table(
    "transaction_audit", "id bigint, tx_id bigint, note string, logged_at timestamp"
)

REQUEST_LOG = Table(
    "change_requests",
    "request_seq bigint, requested_at timestamp, batch_id bigint, kind string, buyer_id bigint, "
    "property_id bigint, listing_id bigint, agent_id bigint, new_agent_id bigint, "
    "neighborhood_id bigint, amount double, interest_rate double, term_years int, "
    "address string, price double, bedrooms int, bathrooms int, area_sqft double, "
    "listing_date date, status string, name string, school_rating int, "
    "air_quality_index double, crime_float double, csv_line string",
)

REJECTED = Table("rejected_requests", f"{REQUEST_LOG.ddl}, reason string")

# Tracks processed requests to prevent reprocessing. ``new_id`` is the generated id of the sale or
# home that the request inserted.
DECISIONS = Table(
    "request_decisions",
    "request_seq bigint, kind string, run_no int, outcome string, new_id bigint",
)

TABLES = BASE_TABLES | _index_by_name(AUDIT, REQUEST_LOG, REJECTED, DECISIONS)

# Key columns, by table, whose values are auto-generated when an insert omits them.
IDENTITY_COLUMNS = {
    table.name: table.key[0]
    for table in (*BASE_TABLES.values(), AUDIT)
    if table.key_width == 1
}

FOREIGN_KEYS = (
    ForeignKey("homes", "agent_id", "agents", SET_NULL),
    ForeignKey("homes", "neighborhood_id", "neighborhoods", SET_NULL),
    ForeignKey("buyers", "preferred_neighborhood_id", "neighborhoods", SET_NULL),
    ForeignKey("sellers", "property_id", "homes", SET_NULL),
    ForeignKey("listings", "property_id", "homes", CASCADE),
    ForeignKey("schools", "neighborhood_id", "neighborhoods", CASCADE),
    ForeignKey("inspections", "property_id", "homes", CASCADE),
    ForeignKey("inspections", "buyer_id", "buyers", CASCADE),
    ForeignKey("mortgages", "buyer_id", "buyers", CASCADE),
    ForeignKey("mortgages", "property_id", "homes", CASCADE),
    ForeignKey("sale_transactions", "buyer_id", "buyers", CASCADE),
    ForeignKey("sale_transactions", "property_id", "homes", CASCADE),
    ForeignKey("favorites", "buyer_id", "buyers", CASCADE),
    ForeignKey("favorites", "property_id", "homes", CASCADE),
)

RATINGS = tuple(range(1, 11))
STATUSES = (AVAILABLE, SOLD)

DOMAINS = (
    Domain("neighborhoods", "school_rating", RATINGS),
    Domain("schools", "rating", RATINGS),
    Domain("listings", "status", STATUSES),
)
