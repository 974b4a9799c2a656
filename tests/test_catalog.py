"""Tests for exporting and loading the catalog's CSV seed file. Malformed lines are synthetic."""

import csv
import random
from decimal import Decimal

from tests.support import assert_same_rows, make_df, make_product, values
from tillhouse.functions.csv_text import format_plain_decimal
from tillhouse.models.products import load_seed
from tillhouse.sources.catalog import export_seed, parse_seed_lines, read_seed
from tillhouse.sources.tables import CATALOG_LINES, PRODUCTS, create_literal_df

PRODUCT_ROWS = [
    make_product("p1", "books", 12.0),
    make_product("p1", "books", 12.0),
    make_product("p10", 'garden, "large"', 0.1),
    make_product("p2", " bücher ", 12345678.5),
    make_product("p2", None, None),
    make_product(None, "books", 0.0005),
]


def test_export_is_byte_identical_regardless_of_row_order(spark, tmp_path):
    path = tmp_path / "products.csv"
    for rows in (PRODUCT_ROWS, PRODUCT_ROWS[::-1]):
        export_seed(make_df(spark, PRODUCTS, rows), str(path))
        assert path.read_bytes().decode() == (
            "product_id,product_category,price\n"
            "p1,books,12.0\n"
            "p1,books,12.0\n"
            'p10,"garden, ""large""",0.1\n'
            "p2, bücher ,12345678.5\n"
            "p2,,\n"
            ",books,0.0005\n"
        )
    assert list(tmp_path.iterdir()) == [path]


def test_multi_partition_export_is_sorted_and_round_trips(
    spark, warehouse, tmp_path, configure, small_slices
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    path = tmp_path / "products.csv"
    rows = [
        make_product(f"p{rng.randrange(500)}", price=rng.random()) for _ in range(300)
    ]
    products_df = make_df(spark, PRODUCTS, rows + PRODUCT_ROWS)

    export_seed(products_df, str(path))

    assert load_seed(warehouse, str(path)).isEmpty()
    assert values(warehouse.read(PRODUCTS)) == values(products_df)
    with path.open(encoding="utf-8", newline="") as file:
        ids = [row["product_id"] or None for row in csv.DictReader(file)]
    assert ids == values(products_df, "product_id")


def test_load_overwrites_dimension_and_returns_rejected_lines(warehouse, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text("product_id,product_category,price\nold,books,1\n")
    load_seed(warehouse, str(path))
    data_lines = [
        '"a","",n/a',
        "",
        " \t",
        "b,books",
        "c,x,1,99",
        "#d,a\\b,NaN",
        'e,24" screens,.5',
    ]
    path.write_bytes(
        "\r\n".join(["product_id,product_category,price", *data_lines]).encode()
    )

    rejected_df = load_seed(warehouse, str(path))

    assert values(rejected_df, "line_text") == ["b,books", "c,x,1,99"]
    assert values(warehouse.read(PRODUCTS)) == [
        ("#d", "a\\b", None),
        ("a", None, None),
        ("e", '24" screens', 0.5),
    ]


def test_parse_seed_lines_matches_read_seed(spark, tmp_path):
    data_lines = [
        '"a","",n/a',
        "",
        " \t",
        "b,books",
        "c,x,1,99",
        '"d ""e"", f",x, 2',
        ",,",
        "g,x,1,",
    ]
    lines = ["product_id,product_category,price", *data_lines]
    (tmp_path / "products.csv").write_text("\n".join(lines))
    seed_df, _ = read_seed(spark, str(tmp_path / "products.csv"))
    lines_df = create_literal_df(spark, enumerate(lines, 7), CATALOG_LINES.ddl)
    assert (
        values(parse_seed_lines(lines_df)) == values(seed_df) and seed_df.count() == 3
    )


def test_export_returns_physical_lines_for_multiline_field(spark, tmp_path):
    path = tmp_path / "products.csv"
    rows = [make_product("p1", "two\nlines"), make_product("p2")]
    lines = values(export_seed(make_df(spark, PRODUCTS, rows), str(path)))
    assert (
        lines == list(enumerate(path.read_text().splitlines(), 1)) and len(lines) == 4
    )


def test_formats_prices_as_shortest_plain_decimal(spark):
    rng = random.Random(5)
    prices = [0.0, -2.5, 2e-3, 1e7, 2e22, 0.1 + 0.2]
    prices += [rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 14) for _ in range(300)]
    df = create_literal_df(spark, [(price,) for price in prices], "price double")
    formatted = [format(Decimal(repr(price)), "f") for price in prices]
    expected = [(text if "." in text else f"{text}.0",) for text in formatted]
    assert_same_rows(df.select(format_plain_decimal(df.price)).collect(), expected)
