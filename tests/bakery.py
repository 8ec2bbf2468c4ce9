"""Hand-written test data in which each item covers an edge case of a cohort or labelling rule."""

from tests.support import parse_utc

DEFAULT_DELIVERY_DATE = "2020-05-01"


def make_sale(
    sold_at,
    item,
    quantity,
    promoted=0,
    category="Bread",
    delivered=DEFAULT_DELIVERY_DATE,
    **overrides
):
    return {
        "sold_at": sold_at,
        "item_description": item,
        "family_name": "Fresh",
        "category_name": category,
        "class_name": "Daily",
        "quantity_sold": quantity,
        "on_promotion": promoted,
        "delivered_at": parse_utc(delivered),
        **overrides,
    }


def make_waste(adjusted_at, item, amount, delivered=DEFAULT_DELIVERY_DATE):
    return {
        "item_description": item,
        "adjusted_at": adjusted_at,
        "adjustment_amount": amount,
        "delivered_at": parse_utc(delivered),
    }


SALES = [
    # Sold on the first day of the sales history, so it does not count as a launch.
    make_sale("01/01/2020 09:00", "OLD", 50),
    make_sale("02/03/2020 09:00", "OLD", 900),
    # Covers the launch week, Monday and Sunday of one week, a gap, a fifth week and the excluded week.
    make_sale("08/01/2020 10:00", "ALPHA", 99, 1),
    make_sale("13/01/2020 00:00", "ALPHA", 10, 1),
    make_sale("19/01/2020 23:59", "ALPHA", 5, 1),
    make_sale("20/01/2020 10:00", "ALPHA", 20),
    make_sale("03/02/2020 10:00", "ALPHA", 30, 1),
    make_sale("10/02/2020 10:00", "ALPHA", 40),
    make_sale("17/02/2020 10:00", "ALPHA", 45),
    make_sale("28/04/2020 10:00", "ALPHA", 500),
    make_sale("unknown", "ALPHA", 700),
    # The launch week is dropped even when the launch falls on a Monday.
    make_sale("06/01/2020 10:00", "MONDAY", 70),
    make_sale("14/01/2020 10:00", "MONDAY", 8),
    make_sale("11/02/2020 10:00", "MONDAY", 12, 1),
    # 31 January plus one month clamps to 29 February. EXACT misses the minimum age and CLAMP meets it.
    make_sale("31/01/2020 10:00", "EXACT", 1),
    make_sale("29/02/2020 10:00", "EXACT", 80),
    make_sale("31/01/2020 10:00", "CLAMP", 1),
    make_sale("01/03/2020 10:00", "CLAMP", 20),
    # Meets the minimum age only through a sale in the excluded week, and ties with the next item.
    make_sale("10/03/2020 10:00", "LATE", 1, category="Deli"),
    make_sale("17/03/2020 10:00", "LATE", 6, category="Deli"),
    make_sale("29/04/2020 10:00", "LATE", 77, category="Deli"),
    make_sale("04/02/2020 10:00", "TIE", 1, category="Deli"),
    make_sale("10/03/2020 10:00", "TIE", 6, category="Deli"),
    # The only item in its category, with one week in which every quantity is null or NaN.
    make_sale("15/01/2020 10:00", "SOLO", 1, category="Soup"),
    make_sale("21/01/2020 10:00", "SOLO", None, None, category="Soup"),
    make_sale("22/01/2020 10:00", "SOLO", float("nan"), category="Soup"),
    make_sale("18/02/2020 10:00", "SOLO", 4, category="Soup"),
    # Null category, so it produces no weekly rows.
    make_sale("08/01/2020 10:00", "NOCAT", 1, category=None),
    make_sale("02/03/2020 10:00", "NOCAT", 60, category=None),
    # Null item, so it does not affect the start date of the sales history.
    make_sale("15/12/2019 10:00", None, 3),
]

WASTE = [
    make_waste("08/01/2020 20:00", "ALPHA", 7),
    make_waste("14/01/2020 20:00", "ALPHA", 3),
    make_waste("15/01/2020 20:00", "ALPHA", -1),
    make_waste("21/01/2020 20:00", "ALPHA", 0),
    make_waste("28/01/2020 20:00", "ALPHA", 9),
    make_waste("04/02/2020 20:00", "ALPHA", 4),
    make_waste("12/02/2020 20:00", "MONDAY", 5),
    make_waste("13/02/2020 20:00", "MONDAY", -5),
    make_waste("18/03/2020 20:00", "LATE", None),
    make_waste("19/03/2020 20:00", "LATE", float("nan")),
    make_waste("14/01/2020 20:00", "GHOST", 1),
]
