"""Fuzzy matching of accounts that belong to the same person despite typos in their contact details.

Two strings are a fuzzy match if they are equal after deleting at most one character from each. This
covers a single substitution, deletion, insertion or transposition. Two accounts are linked if

- their emails are equal, or are long fuzzy matches with identical digits, which keeps 'anna@' and
  'hanna@' separate, as well as 'customer17@' and 'customer18@'; or
- their phones are a fuzzy match and their emails have the same leading name and digits. A phone alone is
  not enough: at scale most numbers are one digit from an unrelated one, and households share a number.

Placeholder contacts and guest accounts are detected by co-occurrence rather than a count threshold, so a
person may have any number of accounts. An email is used for matching only if at least half of its orders
share one phone, and a phone only if at least half of its orders share one name. An account is linked only
through contacts whose name or phone appears on most of its orders. The output includes unmatched accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    inline_outer,
    length,
    lit,
    max_by,
    regexp_extract,
    stack,
    struct,
    substring_index,
    when,
)

from orderloom.functions.contacts import (
    PHONE_DIGITS,
    extract_digits,
    is_email,
    is_phone,
)
from orderloom.functions.spelling import deletion_keys
from orderloom.matching.accounts import aggregate_contact_usage, with_group_id
from orderloom.operators.duplicates import filter_duplicate_candidates
from orderloom.operators.joins import is_hot_key, lookup_join
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet

MIN_LOCAL_PART_LENGTH = 8


def fuzzy_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each person's accounts into one golden record, tolerating typos in emails and phones."""
    return merge_customer_accounts(inputs.order_history(spark, source_dir))


def merge_customer_accounts(orders: DataFrame) -> DataFrame:
    """Return each account with its person's golden record. `person_id` is the person's minimum customer ID.

    The record holds the account count, order count, sales and last order date, plus the most
    frequently used valid email and phone, since typos are rarely repeated.
    """
    contacts = aggregate_contact_usage(orders)
    rank_keys = {
        "email": _contact_rank_key("email", is_email(col("email"))),
        "phone": _contact_rank_key("phone", is_phone(col("phone"))),
    }
    # The same aggregations roll contacts up to accounts, then accounts up to people.
    agg_exprs = [F.max(name).alias(name) for name in (*rank_keys, "last_order_date")]
    agg_exprs += [F.sum(name).alias(name) for name in ("orders", "sales")]
    accounts = contacts.withColumns(rank_keys).groupBy("customer_id").agg(*agg_exprs)
    members = materialise_to_parquet(
        with_group_id(accounts, _generate_typo_tokens(_get_personal_contacts(contacts)))
    )
    people = members.groupBy("group_id").agg(
        count("*").alias("account_count"), *agg_exprs
    )
    id_mapping = members.select("customer_id", "group_id")
    return lookup_join(
        id_mapping, people, ["group_id"], hot=is_hot_key(id_mapping, "group_id")
    ).select(
        "customer_id",
        col("group_id").alias("person_id"),
        "account_count",
        "email.email",
        "phone.phone",
        col("orders").alias("order_count"),
        col("sales").alias("lifetime_value"),
        "last_order_date",
    )


def _contact_rank_key(contact_col: str, is_valid: Column) -> Column:
    """Build a struct that ranks contacts by order count, then recency. Null for invalid contacts."""
    return when(is_valid, struct("orders", "last_order_date", contact_col))


def _get_personal_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts eligible for matching as `customer_id`, `contact`, `is_phone` and `block`.

    `block` is the blocking key and must match exactly. For an email it is the email's digits; for a
    phone it is the name and digits of the accompanying email.
    """
    email = col("email")
    phone = col("phone")
    name = col("name")
    name_and_digits = concat(regexp_extract(email, r"\p{L}+", 0), extract_digits(email))
    with_name = contacts.select(
        "customer_id", "email", "phone", "orders", name_and_digits.alias("name")
    )
    with_shares = lookup_join(
        with_name,
        _get_most_frequent_value(with_name, "email", "phone"),
        ["email"],
        hot=is_hot_key(with_name, "email"),
    )
    with_shares = lookup_join(
        with_shares,
        _get_most_frequent_value(with_name, "phone", "name"),
        ["phone"],
        hot=is_hot_key(with_name, "phone"),
    )
    # Accept a dot too: an email whose '@' was mistyped still has the dot in its domain.
    is_personal_email = email.rlike("[@.]") & (col("phone_share") >= 0.5)
    is_personal_phone = (
        (F.abs(length(phone) - PHONE_DIGITS) <= 1)
        & (name != "")
        & (col("name_share") >= 0.5)
    )
    personal_cols = {
        "email": when(is_personal_email, email),
        "phone": when(is_personal_phone, phone),
    }
    cleaned = materialise_to_parquet(
        with_shares.withColumns(personal_cols).select(with_name.columns)
    )

    account_modes = _get_most_frequent_value(cleaned, "customer_id", "name").join(
        _get_most_frequent_value(cleaned, "customer_id", "phone"), "customer_id"
    )
    eligible = lookup_join(
        cleaned, account_modes, ["customer_id"], hot=is_hot_key(cleaned, "customer_id")
    ).where(
        "(name = usual_name AND name_share > 0.5) OR (phone = usual_phone AND phone_share > 0.5)"
    )
    stack_expr = stack(
        lit(2), email, lit(False), extract_digits(email), phone, lit(True), name
    )
    unpivoted = eligible.select(
        "customer_id", stack_expr.alias("contact", "is_phone", "block")
    )
    return materialise_to_parquet(unpivoted.dropna(subset="contact").distinct())


def _get_most_frequent_value(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's most used value as `usual_<value_col>` and its share of orders as `<value_col>_share`."""
    counts = df.groupBy(key_col, value_col).agg(F.sum("orders").alias("orders"))
    share = F.max("orders") / F.sum("orders")
    return counts.groupBy(key_col).agg(
        max_by(value_col, "orders").alias(f"usual_{value_col}"),
        share.alias(f"{value_col}_share"),
    )


def _generate_typo_tokens(personal_contacts: DataFrame) -> DataFrame:
    """Return `node` and `token` rows for each contact and, where typos are tolerated, its one-character deletions.

    A contact that is alone in its block cannot match anything, so it needs no tokens.
    """
    contact = col("contact")
    allows_fuzzy_match = col("is_phone") | (
        length(substring_index(contact, "@", 1)) >= MIN_LOCAL_PART_LENGTH
    )
    candidates = filter_duplicate_candidates(personal_contacts, ["block"]).where(
        allows_fuzzy_match | is_email(contact)
    )
    keyed = candidates.withColumn("keys", deletion_keys(contact))
    match_keys = when(allows_fuzzy_match, col("keys")).otherwise(F.slice("keys", -1, 1))
    # Use inline_outer so that Spark does not infer a filter that would compute the keys twice.
    exploded = keyed.select("customer_id", "block", inline_outer(match_keys))
    return exploded.select(
        col("customer_id").alias("node"), struct("high", "low", "block").alias("token")
    )
