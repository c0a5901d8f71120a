"""Small edge-case input tables with nulls, duplicates, ties, unmatched IDs and hot keys.

All rows, including the deliberately malformed texts, are synthetic.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from foldwright.sources.schemas import PARCEL_ATTRIBUTES

HUGE_ID = 2**62 + 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "N/A",
    "?!",
    "#hash, first",
    'say "hi", twice ""',
    "back\\slash\\",
    '\\"',
    "  outer spaces  ",
    'a "quoted" \x00 byte',
    "line\nbreak\r\nand\rmore\t\x0b\x0c",
    "ends with a return\r",
    "What's 10k in the U.S. e.g. by e-mail? I'm sure we can't, don't, they'd; it'll",
    "The 9/11 j k rule: a;b<c=d^2+1! B.G. we've you're",
    "İstanbul K ÉCOLE école ﬂoor Привет 地铁 🏠  ",
    "cat dog cat",
    "Dog CAT bird",
    "zero",
    "cat anticat",
    "bird " * 1500 + "dog",
]


def _generate_basket_tables(rng: Random) -> dict[str, list]:
    orders = [(HUGE_ID, 1, "prior", 3, 0, 23, 0.0), (-5, 50, "train", 1, 0, 0, None)]
    for order_id in range(1, 91):
        user_id = 1 if order_id % 3 == 0 else rng.randint(2, 14)
        eval_set = rng.choice(["prior"] * 4 + ["train", "test"])
        days_since_prior = (
            0.0 if user_id == 2 else rng.choice([None, 0.0, 7.0, 2.5, 30.0])
        )
        hour = rng.randint(0, 23)
        orders.append(
            (
                order_id,
                user_id,
                eval_set,
                rng.randint(1, 4),
                order_id % 7,
                hour,
                days_since_prior,
            )
        )
    order_ids = [order[0] for order in orders[:-8]] + [777]
    product_ids = [1] * 6 + list(range(2, 13)) + [HUGE_ID]
    lines = [(3, 1, 1, 1, "prior")] * 60 + [
        (
            rng.choice(order_ids),
            rng.choice(product_ids),
            rng.randint(1, 14),
            rng.randint(0, 1),
            rng.choice(["prior", "prior", "train"]),
        )
        for _ in range(500)
    ]
    boundary_scores = [None, 0.0, 1.0, 0.036, 0.22, 0.21, 0.07, 0.57, 0.99, 0.005]
    scores = [(900, 1, None), (901, 1, 0.036)] + [
        (
            rng.choice(order_ids),
            rng.choice(product_ids),
            rng.choice([*boundary_scores, rng.random(), rng.random()]),
        )
        for _ in range(400)
    ]
    products = [
        (product_id, None, product_id % 4, product_id % 2)
        for product_id in [*range(1, 11), 99]
    ]
    return {
        "basket_orders": orders,
        "basket_lines": lines,
        "basket_scores": scores + scores[:30],
        "basket_products": products,
    }


def _generate_listing_row(rng: Random, listing_id: int) -> dict:
    tags = [
        None,
        "",
        "Elevator",
        "ELEVATOR",
        "elevator ",
        "On-site Park",
        "No Fee",
        "no",
        "Café",
    ]
    long_words = [
        "ﬂoortoceilingwindows",
        "FLOORTOCEILINGWINDOWS",
        "résidence_principale",
    ]
    fragments = [
        *filter(None, EDGE_CASE_TEXTS[:-1]),
        *long_words * 6,
        "<br /><br /><br />",
        "a@b",
    ]
    row = {
        "created": datetime(2015, 12, 20)
        + timedelta(hours=rng.randint(0, 900), microseconds=1),
        "manager_id": rng.choice(
            ["hot"] * 4 + ["", "Hot", f"m{rng.randint(0, 40)}"] * 3
        ),
        "building_id": rng.choice(["0", "0", "", "～", "🏠", "b"]),
        "bedrooms": rng.choice([0, 1, 1, 2, 5]),
        "bathrooms": rng.choice([1.0, 1.0, 1.5, 2.5]),
        "price": rng.choice([1000.0, 1000.0, 2e6, 100.0 * rng.randint(1, 30)]),
        "latitude": rng.choice([0.0, 40.75, 40 + rng.random(), 40 + rng.random()]),
        "longitude": rng.choice([-74.0, -73 - rng.random(), -73 - rng.random()]),
        "street_address": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "display_address": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "description": " ".join(rng.choices(fragments, k=rng.randint(0, 9))),
        "features": rng.choices(tags, k=rng.randint(0, 3)),
        "photos": rng.choices([None, "p"], k=rng.randint(0, 2)),
    }
    return {
        **{name: value for name, value in row.items() if rng.random() > 0.08},
        "listing_id": listing_id,
        "interest_level": rng.choice([None] * 4 + ["low", "low", "medium", "high"]),
    }


def _generate_listing_tables(rng: Random) -> dict[str, list]:
    listing_ids = [HUGE_ID, -3, *range(1, 200)]
    timestamps = [None, 0, 1475279999, 1475280000, 4102444799]
    images = [
        (
            rng.choice([*listing_ids, 5000]),
            rng.choice([*timestamps, *rng.sample(range(1, 2**31), 9)]),
        )
        for _ in range(260)
    ]
    scores = [(7, "lonely", 0.0, 0.2, 0.8), (8, "month", 0.0, 0.0, 0.0)] + [
        (
            listing_id,
            model,
            *[rng.choice([None, 0.0, *[rng.random()] * 9]) for _ in range(3)],
        )
        for listing_id in [HUGE_ID, 5000, *range(9, 70)]
        for model in ("original", "puregrid", "gridprice", "month", "votes")
        if rng.random() < 0.7
    ]
    return {
        "listings": [{"listing_id": 0}]
        + [_generate_listing_row(rng, listing_id) for listing_id in listing_ids],
        "listing_images": images,
        "listing_scores": scores + scores[:5] * 20,
    }


def _generate_parcel_tables(rng: Random) -> dict[str, list]:
    def generate_attribute() -> float | None:
        edge_values = [None, math.nan, math.inf, -math.inf, 0.0, 8.0, -60371066.46]
        return rng.choice(
            [*edge_values, *[2.0] * 5, *[round(rng.uniform(0, 12), 2)] * 12]
        )

    parcels = [{"parcelid": 0}] + [
        {
            "parcelid": parcel_id,
            **{name: generate_attribute() for name in PARCEL_ATTRIBUTES},
            "propertyzoningdesc": rng.choice(EDGE_CASE_TEXTS[:-1]),
            "propertycountylandusecode": rng.choice(["0100", "01, 2 ", ""]),
        }
        for parcel_id in [HUGE_ID, *range(1, 120)]
    ]
    sale_dates = [
        None,
        date(2016, 10, 1),
        date(2017, 12, 31),
        date(2016, 11, 30),
        date(2017, 3, 5),
    ]
    sales = [(4, 0.01, date(2016, 10, 1))] * 70 + [
        (
            rng.choice([HUGE_ID, *range(130)]),
            rng.choice([None, -0.21, 0.27, 3.0, *[rng.gauss(0, 0.1)] * 9]),
            rng.choice(sale_dates),
        )
        for _ in range(200)
    ]
    scores = [(500, "lonely", *[0.1] * 6), (3, "blank", *[None] * 6)]
    scores += [(parcel_id, "constant", *[0.1] * 6) for parcel_id in range(30)]
    scores += [
        (
            parcel_id,
            model,
            *[rng.choice([None, *[rng.gauss(0, 1)] * 7]) for _ in range(6)],
        )
        for parcel_id in [HUGE_ID, *range(50)]
        for model in ("depthwise", "leafwise", "linear")
        if rng.random() < 0.85
    ]
    return {
        "parcels": parcels,
        "parcel_sales": sales,
        "parcel_scores": scores + scores[-3:] * 25,
    }


def _generate_question_tables(rng: Random) -> dict[str, list]:
    pairs = [
        (
            pair_id,
            None,
            None,
            *rng.choices(EDGE_CASE_TEXTS, k=2),
            rng.choice([0, 1, None]),
        )
        for pair_id in [HUGE_ID, *range(90)]
    ]
    words = ("cat", "dog", "Bird", "bird", "is", "email", "unused")
    vectors = {word: [rng.uniform(-1, 1) for _ in range(300)] for word in words}
    vectors |= {"zero": [0.0] * 300, "anticat": [-value for value in vectors["cat"]]}
    scores = [
        (pair_id, model, rng.choice([None, 0.0, 0.5, 0.5, rng.random()]))
        for pair_id in [HUGE_ID, 999, *range(80)]
        for model in ("0.37_wide", "0.37_WIDE", "plain")
        if rng.random() < 0.8
    ]
    return {
        "question_pairs": pairs,
        "word_vectors": list(vectors.items()),
        "question_scores": scores + scores[:40],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all thirteen input tables, keyed by table name."""
    rng = Random(seed)
    return (
        _generate_basket_tables(rng)
        | _generate_listing_tables(rng)
        | _generate_parcel_tables(rng)
        | _generate_question_tables(rng)
    )
