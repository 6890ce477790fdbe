"""Text expressions: HTML to plain text, quote removal, white space and keys."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never visible text, and HTML comments.
_INVISIBLE = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
# A script or style that is never closed hides the rest of the document.
_UNCLOSED_INVISIBLE = r"(?is)<script\b.*$|<style\b.*$|<!--.*$"
_TAG = r"<[^>]*>"

# A named or numeric character reference.
_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
_AMPERSAND = r"&(?:amp|#0*38|#[xX]0*26);"
# Characters that HTML names, apart from the ampersand.
NAMED_CHARACTERS = {name: chr(code) for name, code in name2codepoint.items() if name != "amp"} | {"apos": "'", "nbsp": " "}


def trim_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim only strips ' ')."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_space(col: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def delete_quotes(col: Column) -> Column:
    """Delete every double quote character."""
    return F.translate(col, '"', "")


def decode_entities(col: Column) -> Column:
    """Replace named and numeric character references by their characters; unknown ones stay.

    Ampersands are decoded last, so that '&amp;lt;' becomes the literal '&lt;'.
    """
    found = F.array_distinct(F.regexp_extract_all(col, F.lit(_REFERENCE), F.lit(0)))
    others = F.filter(found, lambda r: ~r.rlike(_AMPERSAND))
    decoded = F.aggregate(others, col, lambda text, r: F.replace(text, r, _character(r)))
    return F.regexp_replace(decoded, _AMPERSAND, "&")


def _character(reference: Column) -> Column:
    name = F.regexp_replace(reference, "[&#;]", "")
    names = F.create_map(*[F.lit(x) for item in NAMED_CHARACTERS.items() for x in item])
    code = F.when(name.rlike("^[xX]"), F.conv(F.substr(name, F.lit(2)), 16, 10)).otherwise(name).try_cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    return F.coalesce(F.when(reference.startswith("&#"), numeric).otherwise(F.try_element_at(names, name)), reference)


def strip_tags(col: Column) -> Column:
    """Remove scripts, styles and comments, then every remaining tag, adding no separator."""
    out = F.regexp_replace(col, _INVISIBLE, "")
    out = F.regexp_replace(out, _UNCLOSED_INVISIBLE, "")
    return F.regexp_replace(out, _TAG, "")


def html_to_text(col: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, quotes deleted,
    white space collapsed and trimmed."""
    return collapse_space(delete_quotes(decode_entities(strip_tags(col))))


def normalize_text(col: Column) -> Column:
    """Plain text normalisation: quotes deleted, white space collapsed, trimmed."""
    return collapse_space(delete_quotes(col))


def truncate_text(col: Column, n: int = 4096) -> Column:
    """First ``n`` characters, as sent to a length-limited scorer."""
    return F.substring(col, 1, n)


def tag_names(col: Column) -> Column:
    """Tag structs -> distinct tag names, trimmed and upper-cased, nulls and blanks removed."""
    names = F.transform(col, lambda s: F.upper(trim_space(s["name"])))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))


def tag_list_string(col: Column) -> Column:
    """Tag structs -> names joined by ', ' and upper-cased."""
    return F.upper(F.array_join(F.transform(col, lambda s: s["name"]), ", "))


def slugify_key(col: Column) -> Column:
    """Safe identifier: trimmed, each run of non-word characters (Unicode-aware) -> '_'."""
    return F.regexp_replace(trim_space(col), r"(?U)\W+", "_")
