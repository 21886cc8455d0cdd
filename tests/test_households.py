import random

from tallyhouse.operators.households import linked_customers
from tallyhouse.primitives.components import connected_components
from tests.builders import make_customer_feed_df, make_df
from tests.comparison import collect_rows


def test_links_customers_only_by_valid_normalized_email_or_phone(spark):
    # The contact details are synthetic test data.
    contacts = [
        (5, " Ann@Example.com ", None),
        (3, "ann@example.com", "(555) 01-00"),
        (9, None, "5550100"),
        (9, "old@example.com", None),
        (4, "old@example.com", None),
        (10, "É@example.com", "000 000"),
        (11, "é@example.com", "000-000"),
        (12, "5550100", "n/a"),
        (13, " ", "n/a"),
        (14, "", None),
        (None, "ann@example.com", "777"),
        (15, None, "777"),
    ]
    customers_df = make_customer_feed_df(
        spark,
        *[dict(zip(("customer_id", "email", "phone"), contact)) for contact in contacts]
    )
    household = [(n, 3, 4) for n in (3, 4, 5, 9)]
    singletons = [(n, n, 1) for n in range(10, 16)]
    assert (
        sorted(collect_rows(linked_customers(customers_df))) == household + singletons
    )


def test_connected_components_handles_long_paths_and_large_star_graph(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = random.Random(0).sample(range(300), 300)
    ascending = range(1000, 1300)
    star = range(2000, 3000)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        *[(leaf, star[-1]) for leaf in star],
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        make_df(spark, "low bigint, high bigint", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(ascending),
        list(star),
    ]
