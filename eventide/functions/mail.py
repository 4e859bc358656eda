"""Alert recipients: fallback address and mail-address validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address used when a login carries no mail address.
FALLBACK_RECIPIENT = "alerts@example.org"

# Whole-string mail-address rule: a local part of one or more dot-separated
# runs of letters, digits and !#$%&'*+/=?^_`{|}~- ; then '@'; then one or more
# labels each followed by a dot; then a last label. A label is letters,
# digits or underscore with hyphens only inside.
_ATOM = "[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = "[A-Za-z0-9_](?:[A-Za-z0-9_-]*[A-Za-z0-9_])?"
MAIL_PATTERN = f"\\A{_ATOM}(?:\\.{_ATOM})*@(?:{_LABEL}\\.)+{_LABEL}\\z"


def resolve_recipient(email: Column, fallback: str = FALLBACK_RECIPIENT) -> Column:
    """The mail address, or ``fallback`` when it is null or empty (a blank is kept)."""
    return F.coalesce(F.nullif(email, F.lit("")), F.lit(fallback))


def is_valid_mail(address: Column) -> Column:
    """True when the whole address matches the rule; a null address is invalid."""
    return F.coalesce(address.rlike(MAIL_PATTERN), F.lit(False))
