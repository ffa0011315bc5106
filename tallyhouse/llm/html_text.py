"""Extract the text, title and links from a web page. Every regex runs in linear time, even on malformed markup."""

import codecs
import html
import re
from dataclasses import dataclass

# Block-level elements, which start a new line of text.
_BLOCK_TAGS = (
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h[1-6] header hr li main nav ol option p pre section summary table td th title tr ul"
).split()

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

_COMMENT = r"!--.*?(?:-->|\Z)"
_HIDDEN_ELEMENT = r"(script|style|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
_DECLARATION = r"[!?][^>]*+>?"
_TAG = r"""(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

_MARKUP = re.compile(f"<(?:{_COMMENT}|{_HIDDEN_ELEMENT}|{_DECLARATION}|{_TAG})", _FLAGS)
_BLOCK = re.compile(f"/?(?:{'|'.join(_BLOCK_TAGS)})", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?"""
)
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", _FLAGS)

# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


@dataclass(frozen=True)
class Page:
    """The visible text, title, meta tags and links of a parsed page."""

    text: str
    title: str | None
    metas: dict[str, str]
    links: list[dict[str, str]]


def decode(body: bytes, content_type: str) -> str:
    """Decode a body using its BOM, Content-Type header or declared charset, in that order, falling back to UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(charset, "replace")
    # HTML requires the charset declaration to appear within the first 1,024 bytes.
    for charset in _CHARSET.findall(f"{content_type} {body[:1024].decode('latin-1')}"):
        try:
            return body.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def parse_page(source: str) -> Page:
    """Parse HTML into one line of text per block, stripping scripts, styles and comments and collapsing whitespace."""
    # Each markup match yields four items: hidden element name, tag name, attributes and trailing text.
    leading_text, *tokens = _MARKUP.split(source.replace("\n", " "))
    tags = [tag.lower() if tag else "" for tag in tokens[1::4]]
    block_tags = {tag for tag in set(tags) if _BLOCK.fullmatch(tag)}
    text_parts = [leading_text]
    title = None
    metas = {}
    links = []
    for tag, attributes, text in zip(tags, tokens[2::4], tokens[3::4]):
        text_parts.append("\n" + text if tag in block_tags else text)
        if tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"element": tag, "url": url})
        elif tag == "meta":
            values = _parse_attributes(attributes)
            if (
                key := values.get("name") or values.get("property")
            ) and "content" in values:
                metas.setdefault(key, values["content"])
        elif tag == "title" and title is None:
            title = _normalize_text(text)
    lines = (_normalize_text(line) for line in "".join(text_parts).split("\n") if line)
    return Page("\n".join(filter(None, lines)), title, metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    # Replace overlong numeric entities first, since Python rejects integer strings with thousands of digits.
    return html.unescape(_OVERLONG_ENTITY.sub("\ufffd", text)) if "&" in text else text
