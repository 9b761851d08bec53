"""Pure-Python reference implementations of the Spark history merge and CSV line validation."""

import datetime
from collections import Counter
from collections.abc import Iterable


def merge(
    history: Iterable[tuple], emails: Iterable, run_date: datetime.date | None
) -> list[tuple]:
    """Return the history after merging one batch of views, given as one email per view."""
    counts = Counter(emails)
    merged, matched = [], set()
    for email, page_view, created_date, last_active in history:
        if email is not None and email in counts:
            merged.append(
                (
                    email,
                    (page_view or 0) + counts[email],
                    created_date or run_date,
                    run_date,
                )
            )
            matched.add(email)
        else:
            merged.append((email, page_view or 0, created_date, last_active))
    return merged + [
        (email, n, run_date, run_date)
        for email, n in counts.items()
        if email not in matched
    ]


def fields(line: str) -> list[str]:
    """Split a CSV line on unquoted commas and strip the enclosing quotes from each field."""
    raw_fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    return [
        text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text
        for text in raw_fields
    ]


def expected_rejection_reason(line: str) -> str | None:
    """Return the first rejection reason for a data line, or ``None`` if it is valid."""
    email, *other_fields = all_fields = fields(line)
    email_parts = email.strip(" ").split("@")
    checks = {
        "stray_quote": any('"' in field for field in all_fields),
        "too_few_fields": not other_fields,
        "too_many_fields": len(other_fields) > 1,
        "missing_email": email_parts == [""],
        "bad_email": len(email_parts) != 2 or not all(email_parts),
    }
    return next((reason for reason, failed in checks.items() if failed), None)
