"""Customer account matching and spelling normalization. All contact details and typos are synthetic."""

import random
import re
from collections import Counter, namedtuple
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from orderloom.functions.spelling import deletion_keys
from orderloom.matching import customer_identity_groups, fuzzy_customer_matching
from orderloom.matching.cities import resolve_canonical_cities
from orderloom.matching.people import merge_customer_accounts
from tests.brute_force import component_roots
from tests.comparing import assert_same_rows, values
from tests.odd_rows import ASTRAL
from tests.rows import make_df, silver_df, read_rows, read_sales, silver_order

Account = namedtuple("Account", "email phone name digits")


def test_identity_groups_match_brute_force(spark, any_shop):
    orders = [
        order
        for order in read_rows(any_shop, "order_history")
        if order["customer_id"] is not None
    ]
    first_id_by_contact, edges = {}, []
    for order in orders:
        email = order["email"].strip(" ").lower()
        digits = re.sub("[^0-9]", "", order["phone"])
        for contact in [email] * ("@" in email) + [digits] * (len(digits) == 12):
            edges.append(
                (
                    order["customer_id"],
                    first_id_by_contact.setdefault(contact, order["customer_id"]),
                )
            )
    groups = component_roots({order["customer_id"] for order in orders}, edges)
    sizes = Counter(groups.values())
    revenue = Counter()
    for sale in read_sales(any_shop):
        revenue[groups.get(sale["customer_id"])] += sale["amount"]
    expected = [
        (customer, group, sizes[group], revenue[group])
        for customer, group in groups.items()
    ]
    assert_same_rows(customer_identity_groups(spark, any_shop).collect(), expected)


def test_merges_accounts_with_typos_but_not_similar_customers():
    accounts = {
        "a1": ("marlowe.finch@shop.example", "+999111000111"),
        "a2": ("marlwoe.finch@shop.example", "+999222000222"),
        "a3": ("Marlowe.Finch.shop.example ", "+999333000333"),
        "a4": ("marlowe@other.example", "(999) 111 000 112"),
        "b1": ("anna@shop.example", "+999444000444"),
        "c1": ("hanna@shop.example", "+999444000444"),
        "d1": ("customer17@shop.example", "+999555000555"),
        "e1": ("customer18@shop.example", "+999666000666"),
        "f1": ("", ""),
        "g1": ("", ""),
    }
    orders = [
        silver_order(customer_id=name, email=email, phone=phone)
        for name, (email, phone) in accounts.items()
    ]
    merged = merge_customer_accounts(silver_df(*orders, orders[0]))
    assert values(merged, "customer_id", "person_id") == [
        (name, f"{name[0]}1") for name in accounts
    ]
    assert values(
        merged.where("customer_id = 'a2'"),
        "account_count",
        "email",
        "phone",
        "lifetime_value",
    ) == [(4, "marlowe.finch@shop.example", "999111000111", 500)]


def test_merged_accounts_match_pairwise_comparison():
    rng = random.Random(4)

    def random_text(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def is_similar(left: str, right: str) -> bool:
        deletion_variants = [
            {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
            for text in (left, right)
        ]
        return bool(set.intersection(*deletion_variants))

    accounts = {}
    for index in range(300):
        name = random_text("abé", 2, 3)
        digits = random_text("12", 2)
        tag = rng.choice(["family", "office", "spares"])
        phone = "99900000" + random_text("123", 3, 4)
        accounts[f"{index:03d}"] = Account(
            f"{name}.{tag}{digits}@shop.example", phone, name + digits, digits
        )

    def is_identifying(account: Account, contact: str, check_field: str) -> bool:
        seen = [
            getattr(a, check_field)
            for a in accounts.values()
            if getattr(a, contact) == getattr(account, contact)
        ]
        return 2 * max(Counter(seen).values()) >= len(seen)

    def are_linked(
        a: Account, b: Account, contact: str, block_key: str, check_field: str
    ) -> bool:
        match = getattr(a, block_key) == getattr(b, block_key) and is_similar(
            getattr(a, contact), getattr(b, contact)
        )
        return (
            match
            and is_identifying(a, contact, check_field)
            and is_identifying(b, contact, check_field)
        )

    edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(accounts, 2)
        for rule in (("email", "digits", "phone"), ("phone", "name", "name"))
        if are_linked(accounts[left_id], accounts[right_id], *rule)
    ]
    orders = [
        silver_order(customer_id=key, email=a.email, phone=a.phone)
        for key, a in accounts.items()
    ]
    actual = values(
        merge_customer_accounts(silver_df(*orders)), "customer_id", "person_id"
    )
    assert len(edges) > 50 and actual == sorted(
        component_roots(accounts, edges).items()
    )


def test_guest_accounts_and_placeholders_do_not_cause_merges():
    people = [
        {"email": f"person{n:03d}@shop.example", "phone": "+999000000000"}
        for n in range(25)
    ]
    orders = [
        silver_order(customer_id=name, **person)
        for person in people
        for name in ("guest", person["email"])
    ]
    assert (
        values(merge_customer_accounts(silver_df(*orders)), "account_count") == [1] * 26
    )


@pytest.mark.parametrize("n_accounts", [11, 1000])
def test_merges_any_number_of_accounts_per_person(n_accounts):
    emails = [
        "marlowe.finch@shop.example",
        "marlowe.finch@shop.example",
        "marlwoe.finch@shop.example",
    ]
    orders = [
        silver_order(customer_id=f"m{i}", email=emails[i % 3])
        for i in range(n_accounts)
    ]
    for name in ("anna.reed", "anna.stone", "boris", "carla", "dmitri"):
        unrelated_contact = {"email": f"{name}@shop.example", "phone": "+999999999999"}
        orders += [
            silver_order(customer_id=account, **unrelated_contact)
            for account in (name, "guest")
        ]
    assert (
        values(merge_customer_accounts(silver_df(*orders)), "account_count")
        == [1] * 6 + [n_accounts] * n_accounts
    )


def test_fuzzy_matching_preserves_accounts_and_total_sales(spark, any_shop):
    accounts = {
        order["customer_id"] for order in read_rows(any_shop, "order_history")
    } - {None}
    total_sales = sum(
        sale["amount"]
        for sale in read_sales(any_shop)
        if sale["customer_id"] is not None
    )
    rows = fuzzy_customer_matching(spark, any_shop).collect()
    assert sorted(row.customer_id for row in rows) == sorted(accounts)
    assert (
        sum(row.lifetime_value for row in rows if row.customer_id == row.person_id)
        == total_sales
    )


def test_deletion_keys_map_one_to_one_to_deletion_variants():
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product(f"a \0{ASTRAL}", repeat=size)
    ] + ["ab" * 300]
    keys_df = (
        make_df("text string", zip(texts))
        .repartition(3)
        .select("text", deletion_keys(col("text")))
    )
    pairs = {
        (text[:i] + text[i + 1 :], keys[i])
        for text, keys in keys_df.collect()
        for i in range(len(text) + 1)
    }
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len({key for _, key in pairs})
    )


def test_detects_typo_at_end_of_long_city_name():
    long_prefix = "past the mill, " * 5000
    orders = silver_df(
        *[
            silver_order(city=long_prefix + suffix)
            for suffix in ("left", "left", "lft", "right")
        ]
    )
    assert values(resolve_canonical_cities(orders), "row_count", "hops") == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_misspellings_resolve_transitively_to_canonical_city():
    counts = {
        "Öston": 5,
        "Östo": 3,
        "Östa": 2,
        "Westen": 1,
        "Weston": 1,
        "Unknown": 9,
        "Unknowm": 1,
        "": 4,
        "X": 1,
    }
    orders = silver_df(
        *[
            silver_order(city=city)
            for city, count in counts.items()
            for _ in range(count)
        ]
    )
    corrected = resolve_canonical_cities(orders).where("hops > 0")
    assert values(corrected, "city", "canonical_city", "hops") == [
        ("Östa", "Öston", 2),
        ("Östo", "Öston", 1),
    ]
