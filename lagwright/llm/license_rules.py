"""Regex signatures for licenses and other usage rights statements.

Patterns match whole words in normalized text: lowercased, with each run of ASCII whitespace and
punctuation collapsed to one space. For example, "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Angle
brackets mark the rule's keyword. Every match contains it, so texts without it can skip the rule.
"""

import re
from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Signature types in ascending order of priority."""

    HINT = 1
    NAME = 2
    GRANT = 3
    TAG = 4
    DENIAL = 5


class Rule(NamedTuple):
    """A detection rule. Unlabeled rules are not reported and only suppress overlapping matches."""

    label: str | None
    priority: int
    keyword: str
    pattern: str

    @classmethod
    def of(cls, label: str | None, priority: int, marked_pattern: str) -> "Rule":
        """Build a rule from a pattern whose keyword is enclosed in angle brackets."""
        prefix, keyword, suffix = re.split("[<>]", marked_pattern)
        return cls(label, int(priority), keyword, prefix + keyword + suffix)


# HINT: brief mention. NAME: license title or URL. GRANT: notice or license text. TAG: SPDX tag.
HINT, NAME, GRANT, TAG, DENIAL = Evidence

# Confidence that the license applies to the text, by evidence type.
CONFIDENCE = {HINT: 0.3, NAME: 0.7, GRANT: 0.95, TAG: 1.0}

_LICENSE = "licen[cs]e"
_UNDER = "(licen[cs]ed|released|distributed|published|available|provided) under( the terms of)?"
_UNDER_THE = f"{_UNDER}( the| an?)?"
_SPDX = "<spdx> license identifier"
_VERSION = "(version |v ?)?"
_GNU_TERMS = f"public {_LICENSE} as published by the free software <foundation>( either)? version"
_CC = "creative <commons>"
_CC_SITE = "<creativecommons> org"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives?)( works)?"
_ANY_NAME = (
    "(mit|bsd|apache|[al]?gpl(v[23])?|mpl|gnu|cc|creative commons|public domain)"
)

_SIGNATURES = {
    # Permissive software licenses
    "mit": [
        (NAME, f"<mit> {_LICENSE}d?"),
        (NAME, f"<expat> {_LICENSE}"),
        (NAME, f"({_LICENSE}|licencia|licenza) <mit>"),
        (NAME, "(der|die) mit <lizenz>"),
        (NAME, "<opensource> org licenses? mit"),
        (GRANT, f"{_UNDER_THE} <mit>( {_LICENSE})?"),
        (GRANT, f"governed by (an?|the) <mit>( style)? {_LICENSE}"),
        (
            GRANT,
            "permission is <hereby> granted free of charge to any person obtaining a copy",
        ),
        (
            GRANT,
            "shall be included in all copies or <substantial> portions of the software",
        ),
        (TAG, f"{_SPDX} mit"),
    ],
    "mit-0": [
        (GRANT, f"({_UNDER_THE} )?mit no <attribution>"),
        (TAG, f"{_SPDX} mit 0"),
    ],
    "x11": [(NAME, f"<x11> {_LICENSE}"), (TAG, f"{_SPDX} x11")],
    "apache": [(NAME, f"<apache>( software)? {_LICENSE}d?")],
    "apache-1": [
        (NAME, f"<apache>( software)? {_LICENSE} {_VERSION}1 [01]"),
        (TAG, f"{_SPDX} apache 1 [01]"),
    ],
    "apache-2": [
        (NAME, f"<apache>( software)? {_LICENSE} {_VERSION}2( 0)?"),
        (NAME, f"<apache> {_VERSION}2( 0)? {_LICENSE}d?"),
        (NAME, f"({_LICENSE}|licencia|lizenz) <apache> {_VERSION}2( 0)?"),
        (NAME, "<apache> org licenses license 2 0"),
        (GRANT, f"{_UNDER_THE} <apache>( {_LICENSE})? {_VERSION}2( 0)?"),
        (
            GRANT,
            "licensed to the <apache> software foundation( asf)? under one or more",
        ),
        (TAG, f"{_SPDX} apache 2 0"),
    ],
    "bsd": [
        (NAME, f"<bsd>( style| like)? {_LICENSE}d?"),
        (
            GRANT,
            "<redistribution> and use in source and binary forms with or without modification",
        ),
        (
            GRANT,
            "<redistributions> of source code must retain the above copyright notice",
        ),
        (
            GRANT,
            "<redistributions> in binary form must reproduce the above copyright notice",
        ),
    ],
    "bsd-0": [
        (NAME, "<0bsd>"),
        (NAME, f"(bsd )?zero <clause>( bsd)? {_LICENSE}"),
        (TAG, f"{_SPDX} 0bsd"),
    ],
    "bsd-2": [
        (NAME, "<bsd> (2|two) clause"),
        (NAME, f"((2|two) clause|simplified) <bsd>( {_LICENSE})?"),
        (NAME, f"<freebsd> {_LICENSE}"),
        (TAG, f"{_SPDX} bsd 2 clause"),
    ],
    "bsd-3": [
        (NAME, "<bsd> (3|three) clause"),
        (NAME, f"((3|three) clause|new|revised|modified) <bsd> {_LICENSE}"),
        (
            GRANT,
            "may be used to <endorse> or promote products derived from this software",
        ),
        (TAG, f"{_SPDX} bsd 3 clause"),
    ],
    "bsd-4": [
        (NAME, "<bsd> (4|four) clause"),
        (NAME, f"((4|four) clause|original) <bsd> {_LICENSE}"),
        (
            GRANT,
            "all <advertising> materials mentioning features or use of this software",
        ),
        (TAG, f"{_SPDX} bsd 4 clause"),
    ],
    "isc": [
        (NAME, f"<isc> {_LICENSE}d?"),
        (
            GRANT,
            "for any purpose with or without fee is <hereby> granted provided that",
        ),
        (TAG, f"{_SPDX} isc"),
    ],
    "zlib": [
        (NAME, f"<zlib>( libpng)? {_LICENSE}"),
        (GRANT, "the origin of this software must not be <misrepresented>"),
        (TAG, f"{_SPDX} zlib"),
    ],
    "boost-1": [
        (NAME, f"<boost> software {_LICENSE}"),
        (NAME, "<boost> org license 1 0 txt"),
        (
            GRANT,
            "permission is <hereby> granted free of charge to any person or organization",
        ),
        (TAG, f"{_SPDX} bsl 1 0"),
    ],
    "psf": [
        (NAME, f"<python> software foundation {_LICENSE}"),
        (NAME, f"<psf> {_LICENSE}"),
        (TAG, f"{_SPDX} (psf|python) 2 0"),
    ],
    "php": [
        (NAME, f"the <php> {_LICENSE}"),
        (GRANT, f"subject to version 3 0[01]? of the <php> {_LICENSE}"),
    ],
    "ruby": [
        (NAME, f"<ruby>( s)? {_LICENSE}"),
        (GRANT, "under the same terms as <ruby>"),
    ],
    "artistic": [
        (NAME, f"<artistic> {_LICENSE} {_VERSION}[12] 0"),
        (NAME, f"(perl|clarified) <artistic> {_LICENSE}"),
        (GRANT, "under the same terms as <perl>( 5)? itself"),
        (TAG, f"{_SPDX} artistic"),
    ],
    "postgresql": [(NAME, f"<postgresql> {_LICENSE}"), (TAG, f"{_SPDX} postgresql")],
    "openssl": [
        (NAME, f"<openssl> {_LICENSE}"),
        (GRANT, "includes software developed by the <openssl> project"),
    ],
    "ncsa": [(NAME, f"<ncsa>( open source)? {_LICENSE}"), (TAG, f"{_SPDX} ncsa")],
    "afl": [(NAME, f"<academic> free {_LICENSE}"), (TAG, f"{_SPDX} afl")],
    "ecl": [(NAME, f"<educational> community {_LICENSE}"), (TAG, f"{_SPDX} ecl")],
    "upl": [(NAME, f"universal <permissive> {_LICENSE}"), (TAG, f"{_SPDX} upl")],
    "blue-oak": [(NAME, f"blue <oak> model {_LICENSE}"), (TAG, f"{_SPDX} blueoak")],
    "mulan": [(NAME, f"<mulan> (psl|permissive software {_LICENSE})")],
    "ms-pl": [(NAME, f"<microsoft> public {_LICENSE}"), (TAG, f"{_SPDX} ms pl")],
    "unicode": [(NAME, f"<unicode>( inc)? {_LICENSE}"), (TAG, f"{_SPDX} unicode")],
    "w3c": [
        (NAME, f"<w3c> (software|document)( notice and| and document)? {_LICENSE}")
    ],
    "beerware": [(NAME, "<beerware>"), (NAME, f"beer <ware> {_LICENSE}")],
    "json": [(GRANT, "the software shall be used for good not <evil>")],
    # Copyleft software licenses
    "gpl": [
        (HINT, "<gpl>"),
        (NAME, f"(gnu )?<general> public {_LICENSE}"),
        (NAME, "gnu <gpl>"),
        (NAME, f"<gpl> {_LICENSE}d?"),
        (NAME, "licence <publique> générale( gnu)?"),
        (NAME, "<licencia> pública general( de)? gnu"),
    ],
    "gpl-1": [
        (NAME, f"(gnu )?<general> public {_LICENSE} {_VERSION}1"),
        (GRANT, f"{_GNU_TERMS} 1"),
    ],
    "gpl-2": [
        (NAME, f"(gnu )?<general> public {_LICENSE} {_VERSION}2( 0)?"),
        (NAME, f"(gnu )?<gpl> {_VERSION}2( 0)?"),
        (NAME, "<gplv2>"),
        (NAME, f"version 2 of the <gnu> general public {_LICENSE}"),
        (GRANT, f"gnu general {_GNU_TERMS} 2"),
        (TAG, f"{_SPDX} gpl 2 0"),
    ],
    "gpl-3": [
        (NAME, f"(gnu )?<general> public {_LICENSE} {_VERSION}3( 0)?"),
        (NAME, f"(gnu )?<gpl> {_VERSION}3( 0)?"),
        (NAME, "<gplv3>"),
        (NAME, f"version 3 of the <gnu> general public {_LICENSE}"),
        (GRANT, f"{_UNDER_THE} <gnu> general public {_LICENSE} {_VERSION}3( 0)?"),
        (GRANT, f"gnu general {_GNU_TERMS} 3"),
        (TAG, f"{_SPDX} gpl 3 0"),
    ],
    "lgpl": [
        (HINT, "<lgpl>"),
        (NAME, f"(gnu )?(lesser|library) <general> public {_LICENSE}"),
        (NAME, "(gnu )?lesser <gpl>"),
    ],
    "lgpl-2": [
        (
            NAME,
            f"(gnu )?(lesser|library) <general> public {_LICENSE} {_VERSION}2( [01])?",
        ),
        (NAME, f"<lgpl> {_VERSION}2( [01])?"),
        (NAME, "<lgplv2>"),
        (GRANT, f"gnu (lesser|library) general {_GNU_TERMS} 2"),
        (TAG, f"{_SPDX} lgpl 2 [01]"),
    ],
    "lgpl-3": [
        (NAME, f"(gnu )?<lesser> general public {_LICENSE} {_VERSION}3( 0)?"),
        (NAME, f"<lgpl> {_VERSION}3( 0)?"),
        (NAME, "<lgplv3>"),
        (GRANT, f"gnu lesser general {_GNU_TERMS} 3"),
        (TAG, f"{_SPDX} lgpl 3 0"),
    ],
    "agpl": [
        (HINT, "<agpl>"),
        (NAME, f"(gnu )?<affero> (general public {_LICENSE}|gpl)"),
    ],
    "agpl-3": [
        (NAME, f"(gnu )?<affero> (general public {_LICENSE}|gpl) {_VERSION}3( 0)?"),
        (NAME, f"<agpl> {_VERSION}3( 0)?"),
        (NAME, "<agplv3>"),
        (GRANT, f"gnu affero general {_GNU_TERMS} 3"),
        (TAG, f"{_SPDX} agpl 3 0"),
    ],
    "mpl": [(NAME, f"<mozilla> public {_LICENSE}")],
    "mpl-1": [
        (NAME, f"<mozilla> public {_LICENSE} {_VERSION}1 [01]"),
        (NAME, f"<mpl> {_VERSION}1 [01]"),
        (TAG, f"{_SPDX} mpl 1 [01]"),
    ],
    "mpl-2": [
        (NAME, f"<mozilla> public {_LICENSE} {_VERSION}2( 0)?"),
        (NAME, f"<mpl> {_VERSION}2 0"),
        (GRANT, "if a copy of the <mpl> was not distributed with this file"),
        (TAG, f"{_SPDX} mpl 2 0"),
    ],
    "epl": [(NAME, f"<eclipse> public {_LICENSE}")],
    "epl-1": [
        (NAME, f"<eclipse> public {_LICENSE} {_VERSION}1 0"),
        (NAME, "eclipse org legal <epl> v10"),
        (TAG, f"{_SPDX} epl 1 0"),
    ],
    "epl-2": [
        (NAME, f"<eclipse> public {_LICENSE} {_VERSION}2 0"),
        (NAME, "eclipse org legal <epl> (2 0|v20)"),
        (TAG, f"{_SPDX} epl 2 0"),
    ],
    "cddl": [
        (HINT, "<cddl>"),
        (NAME, f"common development and <distribution> {_LICENSE}"),
        (TAG, f"{_SPDX} cddl"),
    ],
    "eupl": [
        (NAME, "<eupl>"),
        (NAME, f"<european> union public {_LICENSE}"),
        (TAG, f"{_SPDX} eupl"),
    ],
    "cecill": [
        (NAME, "<cecill>"),
        (GRANT, f"governed by the <cecill>( [bc])? {_LICENSE}"),
    ],
    "osl": [
        (NAME, f"open <software> {_LICENSE} {_VERSION}[123]"),
        (TAG, f"{_SPDX} osl"),
    ],
    "cpl": [(NAME, f"<common> public {_LICENSE}"), (TAG, f"{_SPDX} cpl")],
    "cpal": [(NAME, f"common public <attribution> {_LICENSE}")],
    "ms-rl": [(NAME, f"microsoft <reciprocal> {_LICENSE}"), (TAG, f"{_SPDX} ms rl")],
    "apsl": [(NAME, f"<apple> public source {_LICENSE}"), (TAG, f"{_SPDX} apsl")],
    "lppl": [(NAME, f"<latex> project public {_LICENSE}"), (TAG, f"{_SPDX} lppl")],
    # Source-available licenses with usage restrictions
    "sspl": [(NAME, f"<server> side public {_LICENSE}"), (TAG, f"{_SPDX} sspl")],
    "busl": [(NAME, f"<business> source {_LICENSE}"), (TAG, f"{_SPDX} busl")],
    "elastic": [(NAME, f"<elastic> {_LICENSE}"), (TAG, f"{_SPDX} elastic")],
    "commons-clause": [(NAME, "<commons> clause")],
    "polyform": [
        (NAME, "<polyform> (noncommercial|shield|strict|small business|free trial)")
    ],
    "hippocratic": [(NAME, f"<hippocratic> {_LICENSE}")],
    "openrail": [(NAME, "<openrail>"), (NAME, f"<responsible> ai {_LICENSE}")],
    # Creative Commons
    "cc": [
        (HINT, _CC),
        (HINT, "some rights <reserved>"),
    ],
    "cc-by": [
        (NAME, f"<cc> by ([1-4] [05]|{_LICENSE}d?)"),
        (
            NAME,
            f"{_CC} (attribution|namensnennung|atribución|reconocimiento|paternité)",
        ),
        (NAME, f"{_CC_SITE} licenses by"),
        (NAME, "<attribution> [1-4] [05] (international|unported|generic)"),
        (GRANT, f"{_UNDER_THE} <cc> by"),
        (TAG, f"{_SPDX} cc by"),
    ],
    "cc-by-sa": [
        (NAME, "<cc> by sa"),
        (NAME, f"(creative commons )?<attribution> {_SA}"),
        (NAME, f"{_CC_SITE} licenses by sa"),
        (
            NAME,
            "(creative commons )?<namensnennung> weitergabe unter gleichen bedingungen",
        ),
        (NAME, "(creative commons )?<attribution> partage dans les mêmes conditions"),
        (NAME, "(creative commons )?(atribución|reconocimiento) <compartirigual>"),
        (GRANT, f"{_UNDER_THE} <cc> by sa"),
        (TAG, f"{_SPDX} cc by sa"),
    ],
    "cc-by-nd": [
        (NAME, "<cc> by nd"),
        (NAME, f"(creative commons )?<attribution> {_ND}"),
        (NAME, f"{_CC_SITE} licenses by nd"),
        (NAME, "(creative commons )?<namensnennung> keine bearbeitung(en)?"),
        (NAME, "(creative commons )?<attribution> pas de modification"),
        (GRANT, f"{_UNDER_THE} <cc> by nd"),
        (TAG, f"{_SPDX} cc by nd"),
    ],
    "cc-by-nc": [
        (NAME, "<cc> by nc"),
        (NAME, f"(creative commons )?<attribution> {_NC}"),
        (NAME, f"{_CC_SITE} licenses by nc"),
        (NAME, "(creative commons )?<namensnennung> nicht ?kommerziell"),
        (NAME, "(creative commons )?<attribution> pas d[ ’]utilisation commerciale"),
        (NAME, "(creative commons )?(atribución|reconocimiento) <nocomercial>"),
        (GRANT, f"{_UNDER_THE} <cc> by nc"),
        (TAG, f"{_SPDX} cc by nc"),
    ],
    "cc-by-nc-sa": [
        (NAME, "<cc> by nc sa"),
        (NAME, f"(creative commons )?<attribution> {_NC} {_SA}"),
        (NAME, f"{_CC_SITE} licenses by nc sa"),
        (
            NAME,
            "(creative commons )?(atribución|reconocimiento) <nocomercial> compartirigual",
        ),
        (GRANT, f"{_UNDER_THE} <cc> by nc sa"),
        (TAG, f"{_SPDX} cc by nc sa"),
    ],
    "cc-by-nc-nd": [
        (NAME, "<cc> by nc nd"),
        (NAME, f"(creative commons )?<attribution> {_NC} {_ND}"),
        (NAME, f"{_CC_SITE} licenses by nc nd"),
        (
            NAME,
            "(creative commons )?(atribución|reconocimiento) <nocomercial> sinderivadas",
        ),
        (GRANT, f"{_UNDER_THE} <cc> by nc nd"),
        (TAG, f"{_SPDX} cc by nc nd"),
    ],
    # Licenses for documents, data and fonts
    "gfdl": [
        (NAME, "<gfdl>"),
        (NAME, f"(gnu )?free <documentation> {_LICENSE}"),
        (GRANT, "with no <invariant> sections (with )?no front cover texts"),
        (TAG, f"{_SPDX} gfdl"),
    ],
    "odbl": [
        (NAME, "<odbl>"),
        (NAME, f"open <database> {_LICENSE}"),
        (TAG, f"{_SPDX} odbl"),
    ],
    "odc-by": [
        (NAME, "<odc> by"),
        (NAME, f"open data <commons> attribution {_LICENSE}"),
    ],
    "cdla": [
        (NAME, "<cdla> (permissive|sharing)"),
        (NAME, f"community data {_LICENSE} <agreement>"),
    ],
    "ogl": [
        (NAME, f"open <government> {_LICENSE}"),
        (
            GRANT,
            "contains public <sector> information licen[cs]ed under the open government",
        ),
    ],
    "etalab": [(NAME, "licence <ouverte>"), (TAG, f"{_SPDX} etalab")],
    "dl-de": [(NAME, "<datenlizenz> deutschland")],
    "ofl": [
        (NAME, f"open <font> {_LICENSE}"),
        (NAME, "sil (org )?<ofl>"),
        (TAG, f"{_SPDX} ofl"),
    ],
    "free-art": [(NAME, f"free <art> {_LICENSE}"), (NAME, "licence art <libre>")],
    "open-publication": [(NAME, f"open <publication> {_LICENSE}")],
    "cern-ohl": [(NAME, f"<cern> (ohl|open hardware {_LICENSE})")],
    # Public domain and equivalent licenses
    "cc0": [
        (NAME, "<cc0>"),
        (NAME, f"{_CC} zero"),
        (NAME, f"{_CC_SITE} publicdomain zero"),
        (GRANT, "has <waived> all copyright and related or neighbou?ring rights"),
        (TAG, f"{_SPDX} cc0"),
    ],
    "unlicense": [
        (NAME, "<unlicense>"),
        (GRANT, "free and <unencumbered> software released into the public domain"),
        (TAG, f"{_SPDX} unlicense"),
    ],
    "wtfpl": [(NAME, "<wtfpl>"), (TAG, f"{_SPDX} wtfpl")],
    "pddl": [
        (NAME, f"public domain <dedication> (and )?{_LICENSE}"),
        (TAG, f"{_SPDX} pddl"),
    ],
    "public-domain": [
        (HINT, "public <domain>"),
        (HINT, "<gemeinfrei>"),
        (HINT, "dans le <domaine> public"),
        (HINT, "(de|en el) <dominio> público"),
        (NAME, f"{_CC_SITE} publicdomain mark"),
        (GRANT, "(released|placed|dedicated) (in|into|to) the public <domain>"),
        (GRANT, "this (work|file|code|text|document) is in the public <domain>"),
        (GRANT, "no rights <reserved>"),
        (GRANT, "no known <copyright> restrictions"),
    ],
    # Reserved rights and usage restrictions
    "all-rights-reserved": [
        (GRANT, "all rights (are )?<reserved>"),
        (GRANT, "alle rechte <vorbehalten>"),
        (GRANT, "alle rechten <voorbehouden>"),
        (GRANT, "tous <droits> r[éÉe]serv[éÉe]s"),
        (GRANT, "todos (los derechos|os direitos) <reservados>"),
        (GRANT, "<reservados> todos los derechos"),
        (GRANT, "tutti i diritti (sono )?<riservati>"),
        (GRANT, "<wszelkie> prawa zastrzeżone"),
    ],
    "proprietary": [
        (NAME, f"end user {_LICENSE} <agreement>"),
        (NAME, f"<proprietary> {_LICENSE}"),
        (GRANT, "<proprietary> and confidential"),
        (GRANT, "confidential and <proprietary>"),
        (
            GRANT,
            "unauthori[sz]ed (copying|reproduction)( [a-z]+){0,7} is (strictly )?<prohibited>",
        ),
        (GRANT, "no part of this (publication|book|work|document) may be <reproduced>"),
        (GRANT, "may not be published broadcast rewritten or <redistributed>"),
        (GRANT, "licensed <materials> property of"),
    ],
    "non-commercial": [
        (GRANT, "for (personal (and )?)?non <commercial> (use|purposes) only"),
        (GRANT, "for (personal (and )?)?<noncommercial> (use|purposes) only"),
        (GRANT, "(may|must|shall) not be used for <commercial> purposes"),
        (GRANT, "for (academic|research|educational) <purposes> only"),
    ],
    "no-training": [
        (NAME, "<noai>"),
        (NAME, "<tdm> reservation"),
        (
            GRANT,
            "not be used (to train|for training) (ai|machine learning|language) <models>",
        ),
        (GRANT, "including those for text and data <mining>"),
    ],
    None: [
        (
            DENIAL,
            f"(not|never|no longer) (licen[cs]ed|released) <under>( the| an?)? {_ANY_NAME}",
        ),
        (DENIAL, f"<incompatible> with( the)? {_ANY_NAME}"),
        (DENIAL, f"<compatible> with( the)? {_ANY_NAME}"),
        (DENIAL, f"<unlike>( the)? {_ANY_NAME}"),
        (DENIAL, "not (yet )?in the public <domain>"),
    ],
}

RULES = tuple(
    Rule.of(label, evidence, marked_pattern)
    for label, signatures in _SIGNATURES.items()
    for evidence, marked_pattern in signatures
)
