"""Process the order feed, whose messages can be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from orderlens.functions import codes
from orderlens.functions.digests import quoted
from orderlens.operators.ranking import top_n_per_group

# The code list for each ``{prefix}_cd`` column of a message.
CODE_LISTS = {
    "order_type": codes.ORDER_TYPES,
    "cancel": codes.CANCELLATION_REASONS,
    "cut": codes.CUT_REASONS,
    "reject": codes.REJECTION_REASONS,
    "delivery_block": codes.DELIVERY_BLOCKS,
    "billing_block": codes.BILLING_BLOCKS,
    "credit_block": codes.CREDIT_BLOCKS,
}


def deduplicate_messages(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate messages, selecting only the message key and ``columns`` to minimize the shuffle."""
    return feed.select("line_id", "revision", *columns).distinct()


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the highest revision of each order line, regardless of timestamps."""
    return top_n_per_group(feed, ["line_id"], [desc("revision")], 1, "newness").drop(
        "newness"
    )


def is_open() -> Column:
    """Check whether a message's order line is neither shipped nor cancelled."""
    return expr("slip_days IS NULL AND cancel_cd IS NULL")


def open_lines(feed: DataFrame) -> DataFrame:
    """Return lines whose latest revision is open. Payloads of closing messages are nulled to reduce the shuffle."""
    required_cols = ("line_id", "revision", "slip_days", "cancel_cd")
    payload = {
        name: when(is_open(), col(quoted(name)))
        for name in feed.columns
        if name.lower() not in required_cols
    }
    return get_latest_revisions(feed.withColumns(payload)).filter(is_open())


def decode_codes(messages: DataFrame) -> DataFrame:
    """Add a ``{prefix}_desc`` column for each code column; null if the code is null or unknown."""
    return messages.withColumns(
        {
            f"{prefix}_desc": code_list.describe(f"{prefix}_cd")
            for prefix, code_list in CODE_LISTS.items()
        }
    )
