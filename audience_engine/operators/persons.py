"""Persons behind renter accounts, and exclusion by person instead of by account.

Accounts that share a phone number or an email address belong to one person,
over any number of steps. Whoever asked not to be contacted under one account
must not be contacted under another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.links import connected_components, mixed_key, unmixed
from audience_engine.operators.segment import suppressed_ids
from audience_engine.sources.schemas import SUPPRESSION_LIST
from audience_engine.sources.tables import stored

LINKED_REASON = "linked_account"


def contacts(profiles: DataFrame) -> DataFrame:
    """The contacts of each renter: the digits of its phone numbers and its lower-case, trimmed emails.

    NULL ids and contacts with nothing in them are left out; a contact in several rows comes several times.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    both = F.array(F.struct(F.lit("phone").alias("kind"), digits.alias("contact")), F.struct(F.lit("email").alias("kind"), email.alias("contact")))
    return profiles.where(F.col("renter_id").isNotNull()).select("renter_id", F.inline(both)).where("contact != ''")


def linked_accounts(profiles: DataFrame, job: str) -> DataFrame:
    """``renter_id`` and ``person_id`` of every renter that shares a contact with another one.

    Each renter of a shared contact is linked to the contact's least renter, so
    a number that a third of all renters share costs one link each and no pairs.
    Contacts of a single renter, which most are, end here.
    """
    known = contacts(profiles)
    shared = known.groupBy("kind", "contact").agg(F.min("renter_id").alias("least"), F.max("renter_id").alias("most")).where("least < most")
    links = known.join(shared.drop("most"), ["kind", "contact"]).where("renter_id != least")
    found = connected_components(links.select(mixed_key("renter_id").alias("a"), mixed_key("least").alias("b")), job)
    least = found.groupBy("component").agg(F.min(unmixed("node")).alias("person_id"))
    return stored(found.join(least, "component").select(unmixed("node").alias("renter_id"), "person_id"), job)


def renters_of(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("renter_id").isNotNull()).select("renter_id").distinct()


def persons(profiles: DataFrame, job: str = "persons") -> DataFrame:
    """Each renter's ``person_id``: the least renter id among all accounts linked to it."""
    found = renters_of(profiles).join(linked_accounts(profiles, job), "renter_id", "left")
    return found.select("renter_id", F.coalesce("person_id", "renter_id").alias("person_id"))


def person_suppression(profiles: DataFrame, suppression: DataFrame, job: str = "persons") -> DataFrame:
    """Every renter with its person, how many accounts that has, and whether this account or any of them is listed."""
    listed = suppressed_ids(suppression).withColumn("listed", F.lit(True))
    linked = linked_accounts(profiles, job)
    whole = linked.join(listed, "renter_id", "left").groupBy("person_id").agg(F.count(F.lit(1)).alias("person_renters"), F.count("listed").alias("n_listed"))
    found = renters_of(profiles).join(linked.join(whole, "person_id"), "renter_id", "left").join(listed, "renter_id", "left")
    own = F.col("listed").isNotNull()
    return found.select(
        "renter_id",
        F.coalesce("person_id", "renter_id").alias("person_id"),
        F.coalesce("person_renters", F.lit(1)).cast("long").alias("person_renters"),
        own.alias("listed"),
        F.coalesce(F.col("n_listed") > 0, own).alias("suppressed"),
    )


def exclusion_list(suppression: DataFrame, suppressed: DataFrame) -> DataFrame:
    """The suppression list with a row more for each account that only its person's other accounts exclude."""
    linked = suppressed.where("suppressed and not listed").select("renter_id", F.lit(LINKED_REASON).alias("suppression_reason"), F.lit(None).cast("timestamp").alias("suppressed_at"))
    return suppression.select(*SUPPRESSION_LIST.fieldNames()).unionByName(linked)
