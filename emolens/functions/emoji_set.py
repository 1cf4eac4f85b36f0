"""The emoji code point set and the Han character range used to split texts.

An emoji is ONE code point.  The set is Unicode's ``Emoji=Yes`` property (UTS #51) as of
Unicode 15.1, without ASCII (digits, ``#``, ``*``) and without the regional indicators, so
skin-tone modifiers count as emoji of their own, joined sequences split into their parts,
U+FE0F / U+200D vanish and flags and keycaps vanish.  That is 1,386 code points.

Both classes are written as explicit ``\\x{...}`` ranges: Java's regex engine (Spark) and RE2
(DuckDB) read them identically, and Java has no ``\\p{IsEmoji}``.
"""

from __future__ import annotations

# Emoji=Yes code points of Unicode 15.1, minus ASCII and regional indicators (hexadecimal
# single code points and inclusive ranges, in code point order).
EMOJI_RANGES_HEX = """
A9 AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 23CF 23E9-23F3 23F8-23FA 24C2 25AA-25AB 25B6 25C0
25FB-25FE 2600-2604 260E 2611 2614-2615 2618 261D 2620 2622-2623 2626 262A 262E-262F 2638-263A 2640 2642
2648-2653 265F-2660 2663 2665-2666 2668 267B 267E-267F 2692-2697 2699 269B-269C 26A0-26A1 26A7 26AA-26AB
26B0-26B1 26BD-26BE 26C4-26C5 26C8 26CE-26CF 26D1 26D3-26D4 26E9-26EA 26F0-26F5 26F7-26FA 26FD 2702 2705
2708-270D 270F 2712 2714 2716 271D 2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2764 2795-2797
27A1 27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 1F004 1F0CF 1F170-1F171 1F17E-1F17F
1F18E 1F191-1F19A 1F201-1F202 1F21A 1F22F 1F232-1F23A 1F250-1F251 1F300-1F321 1F324-1F393 1F396-1F397
1F399-1F39B 1F39E-1F3F0 1F3F3-1F3F5 1F3F7-1F4FD 1F4FF-1F53D 1F549-1F54E 1F550-1F567 1F56F-1F570 1F573-1F57A
1F587 1F58A-1F58D 1F590 1F595-1F596 1F5A4-1F5A5 1F5A8 1F5B1-1F5B2 1F5BC 1F5C2-1F5C4 1F5D1-1F5D3 1F5DC-1F5DE
1F5E1 1F5E3 1F5E8 1F5EF 1F5F3 1F5FA-1F64F 1F680-1F6C5 1F6CB-1F6D2 1F6D5-1F6D7 1F6DC-1F6E5 1F6E9 1F6EB-1F6EC
1F6F0 1F6F3-1F6FC 1F7E0-1F7EB 1F7F0 1F90C-1F93A 1F93C-1F945 1F947-1F9FF 1FA70-1FA7C 1FA80-1FA88 1FA90-1FABD
1FABF-1FAC5 1FACE-1FADB 1FAE0-1FAE8 1FAF0-1FAF8
"""

# The Han characters that count as "Chinese text": exactly U+4E00..U+9FA5.  Extension
# characters such as U+35CE and U+20779 are deliberately outside.
HAN_FIRST, HAN_LAST = 0x4E00, 0x9FA5


def emoji_ranges() -> list[tuple[int, int]]:
    """The emoji set as inclusive (first, last) code point ranges."""
    out = []
    for tok in EMOJI_RANGES_HEX.split():
        lo, _, hi = tok.partition("-")
        out.append((int(lo, 16), int(hi or lo, 16)))
    return out


def emoji_code_points() -> frozenset[int]:
    """Every code point of the emoji set (used by tests as an independent check)."""
    return frozenset(cp for lo, hi in emoji_ranges() for cp in range(lo, hi + 1))


def _class_body(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def coarse_spans(ranges, max_gap: int = 0x1000) -> list[tuple[int, int]]:
    """Few wide spans covering every range: ranges closer than ``max_gap`` are merged.  Used
    as a cheap first test so that most characters (ASCII, Han, kana, Hangul, full-width forms)
    are rejected after a handful of comparisons instead of one per range."""
    spans: list[list[int]] = []
    for lo, hi in ranges:
        if spans and lo - spans[-1][1] < max_gap:
            spans[-1][1] = hi
        else:
            spans.append([lo, hi])
    return [(lo, hi) for lo, hi in spans]


def _grouped_body(ranges, size: int = 12) -> str:
    """The ranges in groups that are each looked through only for characters between their first and last one, since
    Java tests the ranges of a class one after the other."""
    groups = [ranges[i : i + size] for i in range(0, len(ranges), size)]
    return "".join(f"[{_class_body([(g[0][0], g[-1][1])])}&&[{_class_body(g)}]]" for g in groups)


#: The five skin-tone modifiers, U+1F3FB..U+1F3FF; each is an emoji of its own, and one that
#: directly follows another emoji colours it.
SKIN_TONE_FIRST, SKIN_TONE_LAST = 0x1F3FB, 0x1F3FF


def ranges_without(ranges, lo: int, hi: int) -> list[tuple[int, int]]:
    """``ranges`` with the code points ``lo..hi`` taken out."""
    out = []
    for a, b in ranges:
        if b < lo or a > hi:
            out.append((a, b))
            continue
        if a < lo:
            out.append((a, lo - 1))
        if b > hi:
            out.append((hi + 1, b))
    return out


_EMOJI_BODY = _class_body(emoji_ranges())
_TONE_BODY = _class_body([(SKIN_TONE_FIRST, SKIN_TONE_LAST)])
_TONABLE_BODY = _class_body(ranges_without(emoji_ranges(), SKIN_TONE_FIRST, SKIN_TONE_LAST))
_COARSE_BODY = _class_body(coarse_spans(emoji_ranges()))
_HAN_BODY = _class_body([(HAN_FIRST, HAN_LAST)])

#: One emoji code point, for Java regexes (Spark): the coarse spans intersected with the exact
#: ranges in groups.  Same matches as :data:`EMOJI_CLASS_RE2`, several times faster on Java.
EMOJI_CLASS = f"[{_COARSE_BODY}&&[{_grouped_body(emoji_ranges())}]]"
#: One emoji code point, as a plain class for engines without class intersection (RE2).
EMOJI_CLASS_RE2 = f"[{_EMOJI_BODY}]"
#: An emoji other than a tone directly followed by a skin-tone modifier: the pair is one match
#: (Java, with the coarse pre-check).
TONED_EMOJI = f"[{_COARSE_BODY}&&[{_TONABLE_BODY}]][{_TONE_BODY}]"
#: The same pair as a plain pattern for RE2.
TONED_EMOJI_RE2 = f"[{_TONABLE_BODY}][{_TONE_BODY}]"
#: One Han character of U+4E00..U+9FA5.
HAN_CLASS = f"[{_HAN_BODY}]"
#: A run of characters that are neither emoji nor Han characters (Java).
NOT_EMOJI_OR_HAN = f"(?:[^{_HAN_BODY}{_COARSE_BODY}]|(?!{EMOJI_CLASS})[{_COARSE_BODY}])++"
#: Anything that is neither an emoji nor a Han character (RE2).
NOT_EMOJI_OR_HAN_RE2 = f"[^{_EMOJI_BODY}{_HAN_BODY}]"
#: Anything that is not a Han character.
NOT_HAN_CLASS = f"[^{_HAN_BODY}]"
#: Any single code point, newlines included.
ANY_CODE_POINT = "(?s)."
