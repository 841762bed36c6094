"""Small made-up tracking events for tests, with odd rows on purpose."""

from jewelbox.sources import schemas

# All ids, emails and URLs below are made up for the tests.
EVENTS = [
    # mongo_id, order_id, device_id, user_id_db, email, ip, store, ts, collection, agent, url, ref, cart
    ("e1", "o1", "d1", "u1", "A@x.example", "10.0.0.1", "1", 1591266092, "checkout_success", "ag1",
     "https://shop.de.example/checkout", None,
     [("100", "500", 1, "$"), ("200", "200", 2, "$")]),
    ("e2", "o2", "d2", None, "b@x.example ", "10.0.0.2", "2", 1591366092, "checkout_success", "ag2",
     "ftp://bad.example/", "HTTP://upper.example/",
     [("100", "€199,99", 1, "€"), ("300", "€149,50", 2, "€"), ("100", "Free", 1, "€")]),
    ("e3", None, "d3", "u3", None, "10.0.0.3", "1", 1591466092, "checkout_success", "ag3",
     "https://shop.de.example/x", None, [("100", "5", 1, "$")]),
    ("e4", "o4", "d4", "u4", None, "10.0.0.9", "3", 1591566092, "add_to_cart_action", "ag4",
     None, None, [("100", "5", 1, "$")]),
    ("e5", "o5", "d5", "", "c@x.example", None, None, None, "checkout_success", "ag5",
     "https://m.shop.co.uk.example/a", None,
     [("100", "5", 0, "$"), (None, "5", 1, "$"), ("abc", "5", 1, "$"), ("100", "n/a", 1, "$"),
      ("100", "7", None, "Ucretsiz"), ("999", "1.234,56", 1, "zł")]),
    ("e6", "o6", "d6", "u1", "a@x.example", "10.0.0.1", "1", 1591666092, "checkout_success", "ag6",
     "https://shop.de.example/checkout", None, []),
    ("e7", "o7", "d7", "u1", None, "10.0.0.1", "1", 1591766092, "checkout_success", "ag7",
     "https://shop.de.example/checkout", None, None),
    ("e1", "o1", "d1", "u1", "A@x.example", "10.0.0.1", "1", 1591266092, "checkout_success", "ag1",
     "https://shop.de.example/checkout", None,
     [("100", "500", 1, "$"), ("200", "200", 2, "$")]),
]

PRODUCTS = [
    ("100", "Ring", "S100", "C1", "ring", "Rings", "f", 90.0, None, 100.0, None),
    ("100", "Ring", "S100", "C1", "ring", "Rings", "f", 10.0, 10.0, 20.0, "€10"),
    ("200", None, None, "C2", "pendant", "Pendants", "m", 5.0, 5.0, 6.0, "$5"),
    ("300", "Brooch", "S300", "C3", "brooch", "Brooches", None, 7.0, 7.0, 8.0, "£7"),
    ("N/A", "Bad", "X", None, None, None, None, 1.0, 1.0, 1.0, None),
    (None, "Null id", "X", None, None, None, None, 1.0, 1.0, 1.0, None),
]

IPS = [
    ("10.0.0.1", "Germany", "Bavaria", "Munich"),
    ("10.0.0.1", "Austria", None, "Vienna"),
    ("10.0.0.2", "France", None, None),
    (None, "Nowhere", None, None),
]


def events_df(spark, rows=EVENTS):
    return spark.createDataFrame(rows, schemas.TRACKING_EVENTS)


def products_df(spark, rows=PRODUCTS):
    return spark.createDataFrame(rows, schemas.PRODUCTS_RAW)


def ips_df(spark, rows=IPS):
    return spark.createDataFrame(rows, schemas.IP_LOCATIONS)


def rates_df(spark):
    from decimal import Decimal
    import datetime as dt
    rows = [("USD", "US Dollar", Decimal("1"), dt.date(2024, 1, 1)),
            ("EUR", "Euro", Decimal("1.09"), dt.date(2024, 1, 1))]
    return spark.createDataFrame(rows, schemas.CURRENCY_RATES)


def domains_df(spark):
    rows = [("de.example", "Germany"), ("co.uk.example", "United Kingdom"),
            ("uk.example", "Ukraine-ish"), ("com.example", None)]
    return spark.createDataFrame(rows, schemas.DOMAIN_COUNTRIES)
