"""Accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.functions.text import trim_spaces
from revspan.operators.links import connected_components

#: Days between two sign-ups under nearly equal names that still count as one person.
DAYS = 7


def _near(links: Column, day: Column) -> Column:
    return F.when(F.abs(F.date_diff(day, links["day"])) <= DAYS, links["user_id"])


def name_links(users: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between users of one country whose names and sign-up days are close.

    ``users`` has ``user_id``, ``country``, ``name`` and ``day``. Names are close
    if they are equal or differ by one character. Two names that differ in one
    place are equal once that character is left out of both; if one has a
    character more, leaving it out gives the other. So each name is filed under
    itself and, for each place, without that character, and only neighbours by
    day within a file are linked.
    """
    people = users.where("country != '' and name is not null and day is not null")
    # Equal names on one day are one entry; its least user stands for it.
    entries = people.groupBy("country", "name", "day").agg(F.min("user_id").alias("user_id"))
    same = people.join(entries.withColumnRenamed("user_id", "b"), ["country", "name", "day"]).select(F.col("user_id").alias("a"), "b")

    places = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(
        places,
        lambda i: F.struct(i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("file")),
    )
    full = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("file")))
    filed = entries.select("country", "day", "user_id", F.inline(F.concat(full, shorter)))
    entry = F.struct("day", "user_id")

    # Names in one file that lack the same character, or none, are all close to each other.
    by_place = Window.partitionBy("country", "file", "place").orderBy("day", "user_id")
    equal = filed.select("day", "user_id", F.lag(entry).over(by_place).alias("before"))
    neighbours = equal.select(F.col("user_id").alias("a"), _near(F.col("before"), F.col("day")).alias("b"))

    # A shortened name is close to the whole name of the same file: the nearest before and after it.
    whole = F.when(F.col("place") == 0, entry)
    by_day = Window.partitionBy("country", "file").orderBy("day")
    before = F.last(whole, ignorenulls=True).over(by_day)
    after = F.first(whole, ignorenulls=True).over(by_day.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    around = filed.select("place", "day", "user_id", before.alias("before"), after.alias("after")).where("place > 0")
    longer = [around.select(F.col("user_id").alias("a"), _near(F.col(c), F.col("day")).alias("b")) for c in ("before", "after")]
    return same.union(neighbours).union(longer[0]).union(longer[1]).where("b is not null and a != b")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Users who signed up more than once, by equal e-mail or close name, with their group.

    ``users`` must hold canonical countries. E-mails and names compare in lower
    case without outer spaces; a null or empty value matches nothing. The group
    is named after its least user_id.
    """
    email, first, last = (F.lower(trim_spaces(c)) for c in ("email", "first_name", "last_name"))
    name = F.when((first != "") & (last != ""), F.concat(first, F.lit(" "), last))
    rows = users.where("user_id is not null").select(
        "user_id", "country", email.alias("email"), name.alias("name"), F.col("signup_date").alias("day")
    )
    mailed = rows.where("email != ''")
    firsts = mailed.groupBy("email").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    by_mail = mailed.join(firsts, "email").select(F.col("user_id").alias("a"), "b")
    roots = connected_components(by_mail.union(name_links(rows)))
    members = roots.union(roots.select("root", "root").distinct())
    groups = members.groupBy("root").agg(F.count("*").alias("group_users"))
    return members.join(groups, "root").select(F.col("vertex").alias("user_id"), F.col("root").alias("group_id"), "group_users")
