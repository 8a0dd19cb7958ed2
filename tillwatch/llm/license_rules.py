"""Signature rules for license detection, grouped into tiers from lowest to highest priority.

Each line holds a label and a regular expression. Patterns match whole words of normalized text: it is
lower-cased, reduced to words separated by single spaces, and has "licence" replaced with "license".
For example, "Apache-2.0" becomes ``apache 2 0`` and "GPLv2+" becomes ``gplv2``. Angle brackets mark the rule's
keywords: the pattern runs only on texts that contain one of them as a word. Patterns match UTF-8 bytes, so
a non-ASCII letter needs its own group to be made optional.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Without a ``label`` it only suppresses other matches. ``pinned`` rules are never suppressed."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


def parse_rule_tier(
    rules_text: str, priority: int, confidence: float, pinned: bool = False
) -> tuple[Rule, ...]:
    """Parse one rule from each non-blank line of ``rules_text``. The label ``-`` means no label."""

    def parse_rule(label: str, raw_pattern: str) -> Rule:
        before, keywords, after = re.fullmatch(
            r"(.*)<([^<>]+)>(.*)", raw_pattern
        ).groups()
        pattern = f"{before}(?:{keywords}){after}"
        return Rule(
            None if label == "-" else label,
            tuple(keywords.split("|")),
            pattern,
            priority,
            confidence,
            pinned,
        )

    return tuple(
        parse_rule(*line.split(maxsplit=1))
        for line in rules_text.splitlines()
        if line.strip()
    )


# Phrases that are always reported, even when other matches overlap them.
KEY_PHRASE_RULES = r"""
cc-by               <cc> by
gpl                 <general> public license
reserved            all rights <reserved>
"""

# Rights statements that do not name a license.
HINT_RULES = r"""
copyright           <copyright> (c |© ?)?(19|20)\d\d
copyright           <©> (19|20)\d\d
copyright           (is|are) protected by (international )?<copyright>
copyright           <urheberrechtlich> geschützt
copyright           protégée?s? par le droit d <auteur>
some-rights         some rights <reserved>
non-commercial      for (personal (and |or )?)?non <commercial> (use|purposes) only
non-commercial      for <noncommercial> (use|purposes) only
non-commercial      not (be used )?for <commercial> (use|purposes)
non-commercial      <commercial> use is (strictly )?(prohibited|forbidden|not permitted)
research-only       for <research|academic|educational> (use|purposes) only
personal-only       for (your )?<personal> use only
no-redistribution   (do|may|must) not (be )?<redistribute|redistributed|republish|republished>
no-redistribution   not for <redistribution|resale>
no-mining           text and data <mining> (is |are )?(prohibited|not permitted|reserved)
no-mining           not be used (for|to) <training|train> (of )?(any )?(ai|artificial intelligence|machine learning)
public-domain       (is|are|placed|released|dedicated) (in|into|to) the public <domain>
public-domain       ist <gemeinfrei>
public-domain       (dans le|au) <domaine> public
public-domain       (de|en el|al) <dominio> público
"""

# Names of license families, without a version.
FAMILY_RULES = r"""
agpl                (gnu )?<affero> (general public license|gpl)
agpl                <agpl>
lgpl                (gnu )?<lesser|library> general public license
lgpl                <lgpl>
gpl                 <gnu> (general public license|public license|gpl)
gpl                 (under|terms of) (the )?<gpl>
gpl                 license publique <générale> gnu
gpl                 <licencia> pública general (de )?gnu
gfdl                (gnu )?free <documentation> license
gfdl                <gfdl>
apache              <apache> (software )?license
bsd                 <bsd> (style |like )?licensed?
mpl                 <mozilla> public license
epl                 <eclipse> public license
cddl                common <development> and distribution license
eupl                european <union> public license
artistic            <artistic> license
cecill              <cecill> (free software )?license
lppl                <latex> project public license
ofl                 (sil )?open <font> license
afl                 <academic> free license
osl                 open <software> license
creative-commons    creative <commons> (public )?(license|lizenz)
creative-commons    (license|licencia( de)?) creative <commons>
cc-by               creative <commons> (attribution|namensnennung|paternité|atribución|reconocimiento)
ogl                 open <government> license
rail                <responsible> ai licenses?
proprietary         end user license <agreement>
proprietary         <proprietary> (and confidential|license)
proprietary         confidential and <proprietary>
reserved            alle rechte <vorbehalten>
reserved            tous <droits> r(é|e)serv(é|e)s
reserved            todos los <derechos> reservados
reserved            todos os <direitos> reservados
reserved            tutti i <diritti> riservati
reserved            alle rechten <voorbehouden>
reserved            wszelkie <prawa> zastrzeżone
reserved            (В|в)се права <защищены>
"""

# Names and identifiers of specific licenses.
NAME_RULES = r"""
0bsd                <0bsd>
0bsd                <zero> clause bsd
afl-2.1             <afl> v?2 1
afl-3.0             <afl> v?3 0
afl-3.0             <academic> free license (version |v ?)?3 0
agpl-3.0            (gnu )?<affero> general public license (version |v ?)?3( 0)?
agpl-3.0            <agpl> (version |v ?)?3( 0)?( only)?
agpl-3.0            <agplv3|agpl3>
agpl-3.0-or-later   <agpl> v?3( 0)? or later
apache-1.1          <apache> (software )?license (version |v ?)?1 1
apache-2.0          <apache> (software )?license (version |v ?)?2( 0)?
apache-2.0          <apache> v?2( 0)? licensed?
apache-2.0          (license|identifier|under( the)?) <apache> v?2( 0)?
apsl-2.0            <apple> public source license (version |v ?)?2 0
artistic-1.0        <artistic> (license )?(version |v ?)?1 0
artistic-2.0        <artistic> (license )?(version |v ?)?2 0
beerware            <beer> ware license
blueoak-1.0.0       blue <oak> model license
bsd-2-clause        <bsd> (2|two) clause
bsd-2-clause        ((2|two) clause|simplified) <bsd>
bsd-2-clause        <freebsd> license
bsd-3-clause        <bsd> (3|three) clause
bsd-3-clause        ((3|three) clause|new|modified|revised) <bsd>
bsd-3-clause-clear  <bsd> 3 clause clear
bsd-4-clause        <bsd> (4|four) clause
bsd-4-clause        ((4|four) clause|original) <bsd> license
bsl-1.0             <boost> software license
busl-1.1            <business> source license
cc0-1.0             <cc0>
cc0-1.0             creative <commons> (zero|public domain dedication)
cc-by-2.0           <cc> by 2 0
cc-by-2.5           <cc> by 2 5
cc-by-3.0           <cc> by 3 0
cc-by-3.0           creative <commons> attribution (license )?3 0
cc-by-4.0           <cc> by 4 0
cc-by-4.0           creative <commons> attribution (license )?4 0
cc-by-nc            <cc> by nc
cc-by-nc            <attribution> non ?commercial
cc-by-nc            <namensnennung> nicht ?kommerziell
cc-by-nc            <attribution> pas d utilisation commerciale
cc-by-nc            <atribución|reconocimiento> no ?comercial
cc-by-nc-nd         <cc> by nc nd
cc-by-nc-nd         <attribution> non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa         <cc> by nc sa
cc-by-nc-sa         <attribution> non ?commercial share ?alike
cc-by-nd            <cc> by nd
cc-by-nd            <attribution> no ?deriv(s|atives|ative works)
cc-by-nd            <namensnennung> keine bearbeitung(en)?
cc-by-sa            <cc> by sa
cc-by-sa            <attribution> share ?alike
cc-by-sa            <namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa            <attribution> partage dans les mêmes conditions
cc-by-sa            <atribución|reconocimiento> compartir ?igual
cc-pdm              public <domain> mark
cddl-1.0            <cddl> (version |v ?)?1 0
cddl-1.1            <cddl> (version |v ?)?1 1
cdla-permissive     (cdla|community data license agreement) <permissive>
cdla-sharing        (cdla|community data license agreement) <sharing>
cecill-2.1          <cecill> v?2 1
cecill-b            <cecill> b
cecill-c            <cecill> c
cpal-1.0            common public <attribution> license
cpl-1.0             <common> public license
dl-de-by-2.0        <datenlizenz> deutschland (\S+ )?namensnennung
ecl-2.0             <educational> community license
elastic-2.0         <elastic> license (version |v ?)?2( 0)?
epl-1.0             <eclipse> public license (version |v ?)?1 0
epl-1.0             <epl> v?1 0
epl-2.0             <eclipse> public license (version |v ?)?2 0
epl-2.0             <epl> v?2 0
etalab-2.0          license <ouverte> (open license )?(version |v ?)?2 0
eupl-1.1            <eupl> (version |v ?)?1 1
eupl-1.2            <eupl> (version |v ?)?1 2
ftl                 <freetype> (project )?license
gfdl-1.2            free <documentation> license (version |v ?)?1 2
gfdl-1.3            free <documentation> license (version |v ?)?1 3
gfdl-1.3            <gfdl> v?1 3
gpl-1.0             <general> public license (version |v ?)1( 0)?
gpl-2.0             <general> public license (gpl )?(version |v ?)2( 0)?
gpl-2.0             <gpl> (version |v ?)?2( 0)?( only)?
gpl-2.0             <gplv2|gpl2>
gpl-2.0-or-later    <gpl> (version |v ?)?2( 0)? or (any )?later
gpl-3.0             <general> public license (gpl )?(version |v ?)3( 0)?
gpl-3.0             <gpl> (version |v ?)?3( 0)?( only)?
gpl-3.0             <gplv3|gpl3>
gpl-3.0-or-later    <gpl> (version |v ?)?3( 0)? or (any )?later
hippocratic         <hippocratic> license
ipl-1.0             <ibm> public license
isc                 <isc> licensed?
isc                 (license|identifier) <isc>
lgpl-2.0            <library> general public license (version |v ?)?2( 0)?
lgpl-2.1            <lesser> general public license (version |v ?)?2 1
lgpl-2.1            <lgpl> (version |v ?)?2 1
lgpl-2.1            <lgplv2> 1
lgpl-2.1-or-later   <lgpl> v?2 1 or later
lgpl-3.0            <lesser> general public license (version |v ?)?3( 0)?
lgpl-3.0            <lgpl> (version |v ?)?3( 0)?
lgpl-3.0            <lgplv3|lgpl3>
lgpl-3.0-or-later   <lgpl> v?3( 0)? or later
lppl-1.3c           <lppl> (version |v ?)?1 3c?
mit                 <mit|expat|x11> (style )?licensed?
mit                 (license|identifier|licensed under( the)?) <mit>
mit-0               <mit> no attribution
mit-0               identifier <mit> 0
mpl-1.1             <mozilla> public license (version |v ?)?1 1
mpl-1.1             <mpl> v?1 1
mpl-2.0             <mozilla> public license (version |v ?)?2 0
mpl-2.0             <mpl> v?2 0
ms-pl               <microsoft> public license
ms-rl               microsoft <reciprocal> license
mulanpsl-2.0        <mulan> (psl|permissive software license) (version |v ?)?2
ncsa                <ncsa> open source license
odbl-1.0            open <database> license
odbl-1.0            <odbl>
odc-by-1.0          open data <commons> attribution license
odc-by-1.0          <odc> by
ofl-1.1             open <font> license (version |v ?)?1 1
ofl-1.1             <ofl> v?1 1
ogl-uk-3.0          open <government> license (version |v ?)?3( 0)?
openldap            <openldap> public license
openrail            <openrail>
openssl             <openssl> license
pddl-1.0            public domain <dedication> and license
php-3.01            <php> license (version |v ?)?3 01
polyform-nc         <polyform> non ?commercial
postgresql          <postgresql> license
psf-2.0             <python> software foundation license
qpl-1.0             <q> public license
ruby                <ruby> license
sleepycat           <sleepycat> (public )?license
sspl-1.0            <server> side public license
sspl-1.0            <sspl> v?1( 0)?
unicode             <unicode> (inc )?license( agreement)?
unlicense           (the|license|identifier) <unlicense>
upl-1.0             universal <permissive> license
vim                 <vim> license
w3c                 <w3c> (software (and document )?|document )(notice and )?license
wtfpl               <wtfpl>
zlib                <zlib> (libpng )?license
zpl-2.1             <zope> public license
classpath-exception <classpath> exception
gcc-exception       <gcc> runtime library exception
llvm-exception      <llvm> exceptions?
"""

# URLs of published licenses.
URL_RULES = r"""
agpl                <gnu> org licenses agpl
apache-2.0          <apache> org licenses license 2 0
bsd-2-clause        <opensource> org licenses? bsd 2 clause
bsd-3-clause        <opensource> org licenses? bsd 3 clause
bsl-1.0             <boost> org license 1 0
cc0-1.0             <creativecommons> org publicdomain zero
cc-by               <creativecommons> org licenses by
cc-by-nc            <creativecommons> org licenses by nc
cc-by-nc-nd         <creativecommons> org licenses by nc nd
cc-by-nc-sa         <creativecommons> org licenses by nc sa
cc-by-nd            <creativecommons> org licenses by nd
cc-by-sa            <creativecommons> org licenses by sa
cc-pdm              <creativecommons> org publicdomain mark
epl-1.0             <eclipse> org legal epl v10
epl-2.0             <eclipse> org legal epl (2 0|v20)
gfdl                <gnu> org (licenses|copyleft) fdl
gpl                 <gnu> org (licenses|copyleft) gpl (html|txt)
lgpl                <gnu> org (licenses|copyleft) (lgpl|lesser) (html|txt)
mit                 <opensource> org licenses? mit
mpl-2.0             <mozilla> org mpl 2 0
odbl-1.0            <opendatacommons> org licenses odbl
ofl                 scripts <sil> org ofl
unlicense           <unlicense> org
"""

# Excerpts from license texts and their standard notices.
LICENSE_TEXT_RULES = r"""
agpl-3.0-or-later   <affero> general public license as published by (\S+ ){4,6}either version 3
gpl-2.0-or-later    gnu <general> public license as published by (\S+ ){4,6}either version 2
gpl-3.0-or-later    gnu <general> public license as published by (\S+ ){4,6}either version 3
lgpl-2.0-or-later   <library> general public license as published by (\S+ ){4,6}either version 2
lgpl-2.1-or-later   <lesser> general public license as published by (\S+ ){4,6}either version 2 1
lgpl-3.0-or-later   <lesser> general public license as published by (\S+ ){4,6}either version 3
gfdl                with no <invariant> sections no front cover texts
apache-2.0          licensed to the <apache> software foundation (asf )?under one or more contributor
artistic-or-gpl     under the same terms as <perl> itself
beerware            you can buy me a <beer> in return
bsd-2-clause        <redistribution> and use in source and binary forms
bsd-3-clause        redistribution and use in source and binary forms (\S+ ){1,130}?<endorse> or promote products
bsd-4-clause        redistribution and use (\S+ ){1,110}?all <advertising> materials (\S+ ){1,70}?products derived
bsl-1.0             to any person or <organization> obtaining a copy of the software and accompanying documentation
fsfap               are permitted in any medium without <royalty> provided the copyright notice
isc                 distribute this software for any purpose with or without <fee> is hereby granted provided
json                the software shall be used for good not <evil>
mit                 permission is <hereby> granted free of charge to any person obtaining a copy
mpl-2.0             this source code form is subject to the terms of the <mozilla> public license
postgresql          for any purpose without <fee> and without a written agreement is hereby granted
proprietary         <unauthorized|unauthorised> (copying|reproduction|use) (\S+ ){0,8}?is (strictly )?prohibited
proprietary         no part of this \S+ may be <reproduced>
public-domain       the author <disclaims> copyright to this source code
unlicense           this is free and <unencumbered> software released into the public domain
us-government       work of the (united states|u s) (federal )?<government> and is not subject to copyright
zlib                the origin of this software must not be <misrepresented>
"""

# Phrases that mention a license without granting it.
DISCLAIMER_RULES = r"""
-                   (not|no longer|never) <licensed|released|distributed> under (the )?(terms of the )?(gnu )?\S+
-                   <compatible|incompatible> with (the )?(gnu )?\S+
-                   ([al]?gpl|mit|bsd)(v\d| v?\d)? <compatible|incompatible>
-                   not in the public <domain>
"""

RULES = (
    *parse_rule_tier(KEY_PHRASE_RULES, priority=0, confidence=0.6, pinned=True),
    *parse_rule_tier(HINT_RULES, priority=1, confidence=0.4),
    *parse_rule_tier(FAMILY_RULES, priority=2, confidence=0.7),
    *parse_rule_tier(NAME_RULES, priority=3, confidence=0.9),
    *parse_rule_tier(URL_RULES, priority=4, confidence=0.95),
    *parse_rule_tier(LICENSE_TEXT_RULES, priority=5, confidence=1.0),
    *parse_rule_tier(DISCLAIMER_RULES, priority=6, confidence=0.0),
)
