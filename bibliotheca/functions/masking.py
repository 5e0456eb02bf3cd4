"""Column masking policies for contact data.

A policy maps (value, active role) to what that role may see. The role is
known when the plan is built, so only one branch of each policy ends up in the
query. Masks must be applied in the projection that first reads the table,
before any caller filter or join, so clear values cannot be probed by
filtering on them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DATA_ENGINEER = "data_engineer"
DATA_ANALYST = "data_analyst"
BUSINESS_MANAGER = "business_manager"

#: Replacement texts of the masks.
FULL_PHONE_MASK = "***-***-****"
PARTIAL_PHONE_SUFFIX = "-****"
EMAIL_MASK = "*** email protegido ***"


def normalise_role(role: str) -> str:
    return role.strip().lower().replace(" ", "_")


def phone_policy(value: Column, role: str) -> Column:
    """Engineers see the phone; analysts its first 6 characters and '-****'
    (NULL stays NULL); every other role a fixed mask, NULL included."""
    r = normalise_role(role)
    if r == DATA_ENGINEER:
        return value
    if r == DATA_ANALYST:
        return F.concat(F.substring(value, 1, 6), F.lit(PARTIAL_PHONE_SUFFIX))
    return F.lit(FULL_PHONE_MASK)


def email_policy(value: Column, role: str) -> Column:
    """Engineers see the e-mail; every other role a fixed mask, NULL included."""
    if normalise_role(role) == DATA_ENGINEER:
        return value
    return F.lit(EMAIL_MASK)


#: Masked columns per table: column -> policy.
POLICIES = {"users": {"phone": phone_policy, "email": email_policy}}


def masked_columns(table: str, role: str) -> list[str]:
    """Columns of ``table`` whose values the role does not see in clear (sorted)."""
    if normalise_role(role) == DATA_ENGINEER:
        return []
    return sorted(POLICIES.get(table, {}))
