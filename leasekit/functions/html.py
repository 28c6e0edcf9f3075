"""Parts of captured pages as column expressions, cut at their tags.

A page is split where a tag opens; each piece then ends where the tag closes.
Every character is read once for each kind of tag, however long the page is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def after(text: Column, mark: str) -> Column:
    """What follows the first ``mark``; null if there is none."""
    at = F.instr(text, mark)
    return F.when(at > 0, F.substring(text, at + len(mark), F.length(text)))


def elements(text: Column, tag: str) -> Column:
    """The contents of all closed ``tag`` elements of a text, in order.

    Each step has a function of its own, since Spark computes an expression
    within one again wherever it is mentioned.
    """
    closed = F.filter(F.split(text, rf"<{tag}(?=[\s>])"), lambda p, i: (i > 0) & F.contains(p, F.lit(f"</{tag}>")))
    opened = F.transform(closed, lambda p: F.substring_index(p, f"</{tag}>", 1))
    return F.transform(opened, lambda p: after(p, ">"))


def bold_after(text: Column, label: str) -> Column:
    """The text of the first bold element after a label; null if there is none."""
    return F.get(elements(after(text, label), "strong"), 0)
