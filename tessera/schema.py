"""Declared tables of the shop and ticketing databases.

Each ``TableSpec`` states a table's columns and types, its key (the first
column), which columns are required, its unique column sets, its references
to parent tables with their delete actions, its check rules, enum label
lists, text length limits and column defaults.  Integrity checks, loads,
cascading deletes and the normalization job are all driven by these specs.

Check rules are written as Spark SQL predicates; the text is also the rule's
name in violation reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

CASCADE = "cascade"
RESTRICT = "restrict"
NO_ACTION = "no action"

# Enum label lists, in their declared order.
ORDER_STATUS = ("New", "Paid", "Shipped", "Delivered", "Cancelled")
RENT_STATUS = ("Active", "Returned", "Cancelled")
CONDITION = ("LikeNew", "Excellent", "Good", "Fair", "NeedsRepair")
BUY_IN_STATUS = ("Accepted", "Rejected", "PreparedForSale", "Sold")
BOOKING_STATUS = ("Booked", "Completed", "Cancelled")
REPAIR_STATUS = ("Accepted", "InProgress", "WaitingForParts", "Completed", "Cancelled", "IssuedToCustomer")
SETUP_STATUS = ("Accepted", "InProgress", "Completed", "Cancelled", "IssuedToCustomer")
SETUP_TYPE = ("Basic", "Full", "StringsReplacement", "IntonationAdjustment", "NeckAdjustment")

# Default values that stand for "the time of the write" or "the day of the write".
NOW = "now"
TODAY = "today"


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent``'s key."""

    column: str
    parent: str
    on_delete: str = NO_ACTION


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    optional: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = ()
    checks: tuple[str, ...] = ()
    enums: tuple[tuple[str, tuple[str, ...]], ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    time_of_day: tuple[str, ...] = ()
    defaults: tuple[tuple[str, object], ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.optional]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


# ---------------------------------------------------------------- shop, first schema

SHOP_CUSTOMER = TableSpec(
    "shop_customer",
    (("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("email", TEXT),
     ("phone", TEXT), ("password_hash", TEXT)),
    optional=("phone",),
    unique=(("email",),),
    lengths=(("first_name", 100), ("last_name", 100), ("email", 255), ("phone", 20),
             ("password_hash", 255)),
)

SHOP_CATEGORY = TableSpec(
    "shop_category",
    (("category_id", ID), ("name", TEXT), ("description", TEXT)),
    optional=("description",),
    lengths=(("name", 100),),
)

SHOP_PRODUCT = TableSpec(
    "shop_product",
    (("product_id", ID), ("category_id", ID), ("brand", TEXT), ("model", TEXT),
     ("price", MONEY), ("stock_quantity", INT)),
    references=(Reference("category_id", "shop_category", RESTRICT),),
    checks=("price > 0", "stock_quantity >= 0"),
    lengths=(("brand", 100), ("model", 100)),
)

SHOP_ORDER = TableSpec(
    "shop_order",
    (("order_id", ID), ("customer_id", ID), ("order_date", TS), ("status", TEXT),
     ("shipping_address", TEXT), ("total_amount", MONEY)),
    references=(Reference("customer_id", "shop_customer", CASCADE),),
    checks=("total_amount >= 0",),
    enums=(("status", ORDER_STATUS),),
    lengths=(("shipping_address", 255),),
    defaults=(("order_date", NOW), ("status", "New")),
)

SHOP_ORDER_ITEM = TableSpec(
    "shop_order_item",
    (("order_item_id", ID), ("order_id", ID), ("product_id", ID), ("quantity", INT),
     ("unit_price", MONEY)),
    unique=(("order_id", "product_id"),),
    references=(Reference("order_id", "shop_order", CASCADE),
                Reference("product_id", "shop_product", RESTRICT)),
    checks=("quantity > 0", "unit_price > 0"),
)

SHOP_RENT = TableSpec(
    "shop_rent",
    (("rent_id", ID), ("customer_id", ID), ("product_id", ID), ("pick_up_date", TS),
     ("duration", INT), ("return_date", TS), ("status", TEXT),
     ("percentage_from_price", PERCENT), ("total_rent_price", MONEY),
     ("deposit_amount", MONEY)),
    references=(Reference("customer_id", "shop_customer", CASCADE),
                Reference("product_id", "shop_product", RESTRICT)),
    checks=("duration > 0", "return_date >= pick_up_date", "percentage_from_price > 0",
            "total_rent_price > 0", "deposit_amount >= 0"),
    enums=(("status", RENT_STATUS),),
)

SHOP_BUY_IN = TableSpec(
    "shop_buy_in",
    (("buy_in_id", ID), ("customer_id", ID), ("product_id", ID), ("condition", TEXT),
     ("status", TEXT), ("buy_in_price", MONEY), ("selling_price", MONEY),
     ("total_profit", MONEY), ("is_sold", BOOL)),
    unique=(("product_id",),),
    references=(Reference("customer_id", "shop_customer", CASCADE),
                Reference("product_id", "shop_product", RESTRICT)),
    checks=("buy_in_price > 0", "selling_price > 0", "total_profit >= 0"),
    enums=(("condition", CONDITION), ("status", BUY_IN_STATUS)),
    defaults=(("is_sold", False),),
)

# ---------------------------------------------------------------- shop, services

SHOP_STUDIO_BOOKING = TableSpec(
    "shop_studio_booking",
    (("studio_id", ID), ("customer_id", ID), ("record_date", TS), ("status", TEXT), ("duration", INT), ("price", MONEY)),
    references=(Reference("customer_id", "shop_customer", CASCADE),),
    checks=("duration > 0", "price > 0"),
    enums=(("status", BOOKING_STATUS),),
)

SHOP_REPAIR = TableSpec(
    "shop_repair",
    (("repair_id", ID), ("customer_id", ID), ("product_id", ID), ("accepted_date", TS), ("completion_date", TS),
     ("status", TEXT), ("problem_description", TEXT), ("repair_details", TEXT), ("estimated_price", MONEY),
     ("final_price", MONEY)),
    optional=("completion_date", "final_price"),
    references=(Reference("customer_id", "shop_customer", CASCADE), Reference("product_id", "shop_product", RESTRICT)),
    checks=("estimated_price > 0", "final_price > 0", "completion_date >= accepted_date"),
    enums=(("status", REPAIR_STATUS),),
)

SHOP_SETUP = TableSpec(
    "shop_setup",
    (("setup_id", ID), ("customer_id", ID), ("product_id", ID), ("accepted_date", TS), ("completed_date", TS),
     ("status", TEXT), ("setup_type", TEXT), ("price", MONEY)),
    optional=("completed_date",),
    references=(Reference("customer_id", "shop_customer", CASCADE), Reference("product_id", "shop_product", RESTRICT)),
    checks=("price > 0", "completed_date >= accepted_date"),
    enums=(("status", SETUP_STATUS), ("setup_type", SETUP_TYPE)),
)

# ---------------------------------------------------------------- ticketing

TICKET_VENUE = TableSpec(
    "ticket_venue",
    (("venue_id", ID), ("name", TEXT), ("location", TEXT), ("capacity", INT)),
    checks=("capacity > 0",),
    lengths=(("name", 255), ("location", 255)),
)

TICKET_EVENT = TableSpec(
    "ticket_event",
    (("event_id", ID), ("venue_id", ID), ("name", TEXT), ("event_date", DATE),
     ("event_time", TEXT), ("event_type", TEXT)),
    references=(Reference("venue_id", "ticket_venue", NO_ACTION),),
    lengths=(("name", 255), ("event_type", 100)),
    time_of_day=("event_time",),
)

TICKET_ACCOUNT = TableSpec(
    "ticket_account",
    (("customer_id", ID), ("username", TEXT), ("first_name", TEXT), ("last_name", TEXT),
     ("email", TEXT), ("phone", TEXT), ("password_hash", TEXT),
     ("registration_date", DATE)),
    optional=("phone",),
    unique=(("username",), ("email",)),
    lengths=(("username", 100), ("first_name", 100), ("last_name", 100), ("email", 255),
             ("phone", 20), ("password_hash", 255)),
    defaults=(("registration_date", TODAY),),
)

TICKET_TIER = TableSpec(
    "ticket_tier",
    (("ticket_type_id", ID), ("event_id", ID), ("type_name", TEXT), ("price", MONEY),
     ("allocated_quantity", INT)),
    references=(Reference("event_id", "ticket_event", NO_ACTION),),
    checks=("price >= 0", "allocated_quantity >= 0"),
    lengths=(("type_name", 50),),
    defaults=(("allocated_quantity", 0),),
)

TICKET_PURCHASE = TableSpec(
    "ticket_purchase",
    (("purchase_id", ID), ("customer_id", ID), ("ticket_type_id", ID),
     ("purchase_date", TS), ("quantity", INT), ("total_price", MONEY)),
    references=(Reference("customer_id", "ticket_account", NO_ACTION),
                Reference("ticket_type_id", "ticket_tier", NO_ACTION)),
    checks=("quantity > 0", "total_price >= 0"),
    defaults=(("purchase_date", NOW),),
)

SHOP_TABLES = (SHOP_CUSTOMER, SHOP_CATEGORY, SHOP_PRODUCT, SHOP_ORDER, SHOP_ORDER_ITEM,
               SHOP_RENT, SHOP_BUY_IN)
TICKETING_TABLES = (TICKET_VENUE, TICKET_EVENT, TICKET_ACCOUNT, TICKET_TIER, TICKET_PURCHASE)
ALL_TABLES = SHOP_TABLES + TICKETING_TABLES
#: Studio bookings, repairs and setups, which the shop keeps beside its trade.
SERVICE_TABLES = (SHOP_STUDIO_BOOKING, SHOP_REPAIR, SHOP_SETUP)
SPECS = {spec.name: spec for spec in ALL_TABLES + SERVICE_TABLES}

# ---------------------------------------------------------------- shop, normalized schema
# Brand moves to its own table; stored derived values are dropped; category
# names become unique.

BRAND = TableSpec(
    "brand",
    (("brand_id", ID), ("name", TEXT)),
    unique=(("name",),),
    lengths=(("name", 100),),
)

SHOP_CATEGORY_V2 = TableSpec(
    "shop_category", SHOP_CATEGORY.columns, optional=SHOP_CATEGORY.optional,
    unique=(("name",),), lengths=SHOP_CATEGORY.lengths,
)

SHOP_PRODUCT_V2 = TableSpec(
    "shop_product",
    (("product_id", ID), ("category_id", ID), ("brand_id", ID), ("model", TEXT),
     ("price", MONEY), ("stock_quantity", INT)),
    references=(Reference("category_id", "shop_category", RESTRICT),
                Reference("brand_id", "brand", RESTRICT)),
    checks=SHOP_PRODUCT.checks,
    lengths=(("model", 100),),
)

# Stored derived columns that the normalized schema drops, per table.
DERIVED_COLUMNS = {
    "shop_order": ("total_amount",),
    "shop_rent": ("total_rent_price",),
    "shop_buy_in": ("total_profit", "is_sold"),
}


def _without(spec: TableSpec, dropped: tuple[str, ...]) -> TableSpec:
    return TableSpec(
        spec.name,
        tuple((c, t) for c, t in spec.columns if c not in dropped),
        optional=spec.optional,
        unique=spec.unique,
        references=spec.references,
        checks=tuple(r for r in spec.checks if not any(d in r for d in dropped)),
        enums=spec.enums,
        lengths=spec.lengths,
        time_of_day=spec.time_of_day,
        defaults=tuple((c, v) for c, v in spec.defaults if c not in dropped),
    )


NORMALIZED_TABLES = (
    BRAND,
    SHOP_CUSTOMER,
    SHOP_CATEGORY_V2,
    SHOP_PRODUCT_V2,
    _without(SHOP_ORDER, DERIVED_COLUMNS["shop_order"]),
    SHOP_ORDER_ITEM,
    _without(SHOP_RENT, DERIVED_COLUMNS["shop_rent"]),
    _without(SHOP_BUY_IN, DERIVED_COLUMNS["shop_buy_in"]),
)
NORMALIZED_SPECS = {spec.name: spec for spec in NORMALIZED_TABLES}


def without_rules_on(spec: TableSpec, columns: tuple[str, ...]) -> TableSpec:
    """The same table, with no rule that reads one of the columns."""
    return replace(spec, optional=(*spec.optional, *columns), checks=_without(spec, columns).checks)


def children_of(parent: str, specs=ALL_TABLES) -> list[tuple[TableSpec, Reference]]:
    """Every (child table, reference) pointing at ``parent``."""
    return [(s, r) for s in specs for r in s.references if r.parent == parent]
