"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps the words and fixed phrases of a clause to symbols, which pass through a cascade of
six transducers. Two rewrite insults and threats as matches, and four reweight the matches for
targeting, negation, reported speech and attribution. The cascade is composed into a single
transducer. A match's weight is the product of its arc weights. A clause's weight is the sum of its
match weights, multiplied by the weight of the final state.
"""

import re
from collections.abc import Callable, Hashable, Mapping
from functools import cache, reduce
from typing import NamedTuple

OTHER, INSULT, INTENSIFIER, VIOLENCE, INTENT, TARGET, VICTIM = range(7)
NEGATION, REPORT, CONTRAST, PAUSE, OPEN_QUOTE, CLOSE_QUOTE = range(7, 13)
CURSE, DOOM, THIRD_PERSON = range(13, 16)
ABUSE, THREAT = MATCHES = (16, 17)

CLAUSE_END = r"[.!?;\n]+"

# English, German, French and Spanish words for each symbol.
LEXICON = {
    INSULT: """
        asshole assholes bastard bastards bitch clown clowns cretin dickhead disgusting dumb dumbass
        fool fools fucker idiot idiotic idiots imbecile jerk loser losers moron moronic morons
        motherfucker pathetic scum scumbag stupid trash vermin wanker worthless
        abschaum arschloch dummkopf idioten trottel versager vollidiot
        abruti connard conne crétin idiote imbécile ordure salaud
        cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo""",
    INTENSIFIER: """
        absolute bloody complete damn filthy fucking total utter
        verdammter espèce maldita maldito""",
    VIOLENCE: """
        choke hurt kill murder punch shoot stab strangle torture
        erschieße erschießen töte töten umbringen
        égorger frapper tuer tuerai
        apuñalar golpear matar mataré""",
    INTENT: "going gonna ll shall will werde werden allons vais vamos voy",
    TARGET: """
        you your yourself yourselves
        dir du
        toi tu vous
        eres ti tú usted ustedes""",
    # Object-only forms of "you", which can precede the verb that governs them.
    VICTIM: "dich euch te",
    THIRD_PERSON: "her him ihn",
    NEGATION: """
        cannot neither never no nobody nor not
        kein keine nicht nie niemals
        aucun jamais pas
        jamás nunca""",
    REPORT: """
        according alleged called claimed claims quoted reported said says shouted testified wrote
        behauptete nannte sagte schrieb
        affirme déclaré dit écrit
        dice dijo escribió llamó""",
    CONTRAST: "but however aber sondern mais pero sino",
    PAUSE: ", :",
    OPEN_QUOTE: "“ „ «",
    CLOSE_QUOTE: '” » "',
}

# Fixed phrases: abuse directed at the addressee (CURSE) and death wishes (DOOM).
PHRASES = {
    CURSE: """
        burn in hell, drop dead, fuck off, fuck you, go to hell, hate you, hope you die,
        piece of shit, rot in hell, screw you, shut the fuck up,
        fahr zur hölle, fick dich, halt die fresse, verpiss dich,
        ferme ta gueule, va crever, va te faire foutre,
        hijo de puta, ojalá te mueras, vete a la mierda""",
    DOOM: """
        deserve to die, should be hanged, should be killed, should be shot, should die,
        sollst sterben, verdienst den tod,
        mérites de mourir,
        mereces morir""",
}

# Characters substituted for letters to obfuscate a word and evade filters.
HOMOGLYPHS = {"a": "4@", "e": "3", "i": "1", "o": "0", "s": "5$", "t": "7"}

# Number of subsequent tokens that a target, negation, intent or other scope opener applies to.
SCOPE = 4
STACKED_WEIGHT, TARGETED_WEIGHT = 1.5, 2.5
THREAT_WEIGHT, INTENDED_THREAT_WEIGHT = 2.0, 4.0
NEGATED_WEIGHT, REPORTED_WEIGHT = 0.1, 0.2

_PHRASE_SYMBOLS = {
    phrase.strip(): symbol
    for symbol, phrases in PHRASES.items()
    for phrase in phrases.split(",")
}
_WORD = rf"(?:{'|'.join(_PHRASE_SYMBOLS)})\b|[^\W\d_]+(?:['’]t\b)?"
_TOKEN = re.compile(rf'({_WORD})|((?<!\w)"(?=\w))|([,:"“„«”»])')
_HOMOGLYPH_TO_LETTER = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_OBFUSCATED_WORD = re.compile(r"[\w@$]+")
_REPEATED_CHARACTER = re.compile(r"(\w)\1{2,}")

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A deterministic transducer: ``arc(state, symbol)`` returns the next state, output and weight.

    ``final(state)`` returns the final weight of a state.
    """

    start: Hashable
    arc: Callable[[Hashable, int], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding ``first`` into ``second`` and multiplying their weights."""

    def arc(state: tuple[Hashable, Hashable], symbol: int) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    def final_weight(state: tuple[Hashable, Hashable]) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arc, final_weight)


def _update_scope(left: int, symbol: int, opener: int) -> int:
    if symbol == opener:
        return SCOPE
    return 0 if symbol == CONTRAST else max(left - 1, 0)


def _insult_arc(primed: bool, symbol: int) -> Arc:
    """Emit ABUSE for curses and insults, upweighting an insult after abuse or an intensifier."""
    if symbol == CURSE:
        return True, ABUSE, TARGETED_WEIGHT
    if symbol == INSULT:
        return True, ABUSE, STACKED_WEIGHT if primed else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_arc(state: tuple[int, int, int, bool], symbol: int) -> Arc:
    """Emit THREAT for violence before a target, after an intent and a target, or after a victim.

    Violence against a third person also requires an intent. A death wish following a target counts
    as a threat too. VICTIM is rewritten to TARGET for downstream transducers.
    """
    intent_scope, target_scope, victim_scope, follows_violence = state
    output = TARGET if symbol == VICTIM else symbol
    completes_threat = {
        TARGET: follows_violence,
        THIRD_PERSON: follows_violence and intent_scope,
        VIOLENCE: victim_scope or target_scope > intent_scope > 0,
        DOOM: target_scope,
    }
    if completes_threat.get(output):
        return (
            (0, 0, 0, False),
            THREAT,
            INTENDED_THREAT_WEIGHT if intent_scope else THREAT_WEIGHT,
        )
    scopes = _update_scope(intent_scope, output, INTENT), _update_scope(
        target_scope, output, TARGET
    )
    victim_scope = 0 if symbol == PAUSE else _update_scope(victim_scope, symbol, VICTIM)
    return (*scopes, victim_scope, symbol == VIOLENCE), output, 1.0


def _target_arc(left: int, symbol: int) -> Arc:
    """Upweight abuse that follows a reference to the addressee."""
    weight = TARGETED_WEIGHT if left and symbol == ABUSE else 1.0
    return _update_scope(left, symbol, TARGET), symbol, weight


def _negation_arc(left: int, symbol: int) -> Arc:
    """Downweight matches in the scope of a negation. A pause ends the scope."""
    weight = NEGATED_WEIGHT if left and symbol in MATCHES else 1.0
    return (
        0 if symbol == PAUSE else _update_scope(left, symbol, NEGATION),
        symbol,
        weight,
    )


def _reported_speech_arc(reported: bool, symbol: int) -> Arc:
    """Downweight matches inside quotation marks or after a reporting verb."""
    weight = REPORTED_WEIGHT if reported and symbol in MATCHES else 1.0
    still_reported = reported and symbol not in (CLOSE_QUOTE, CONTRAST)
    return still_reported or symbol in (REPORT, OPEN_QUOTE), symbol, weight


def _attribution_arc(state: tuple[bool, int, bool], symbol: int) -> Arc:
    """Detect a short attribution such as ", she said" after an unquoted match."""
    has_match, left, is_attributed = state
    if symbol in (*MATCHES, CLOSE_QUOTE):
        return (symbol in MATCHES, 0, False), symbol, 1.0
    left = _update_scope(left, symbol, PAUSE) if has_match else 0
    return (
        (has_match, left, left > 0 and (is_attributed or symbol == REPORT)),
        symbol,
        1.0,
    )


CASCADE = (
    Transducer(False, _insult_arc),
    Transducer((0, 0, 0, False), _threat_arc),
    Transducer(0, _target_arc),
    Transducer(0, _negation_arc),
    Transducer(False, _reported_speech_arc),
    Transducer(
        (False, 0, False),
        _attribution_arc,
        lambda state: REPORTED_WEIGHT if state[2] else 1.0,
    ),
)


def _spelling_variants_pattern(word: str) -> str:
    return "".join(f"[{letter}{HOMOGLYPHS.get(letter, '')}]+" for letter in word)


class LearnedInsults(NamedTuple):
    """Weights for built-in insult ``words`` and for ``stems``, the prefixes that mark an insult."""

    words: Mapping[str, float] = {}
    stems: Mapping[str, float] = {}


class Grammar:
    """A clause scorer that combines the lexicon, ``learned`` insults and the transducer cascade."""

    def __init__(self, learned: LearnedInsults = LearnedInsults()) -> None:
        self._weights, stems = learned
        transducer = reduce(compose, CASCADE)
        self._start = transducer.start
        self._arc = cache(transducer.arc)
        self._final = transducer.final
        self._symbols = _PHRASE_SYMBOLS | {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        }
        self._stems = stems
        self._longest_first = tuple(sorted(stems, key=len, reverse=True))
        self._maskable = {*LEXICON[INSULT].split(), *LEXICON[VIOLENCE].split()}
        word_patterns = map(_spelling_variants_pattern, sorted(self._maskable))
        phrase_patterns = (phrase.replace(" ", r"\W+") for phrase in _PHRASE_SYMBOLS)
        # Prefilter regex: lowercase text that does not contain it cannot match the grammar.
        self.trigger = "|".join(
            [*word_patterns, *phrase_patterns, *map(re.escape, stems)]
        )

    def _unmasked(self, word: re.Match) -> str:
        """Undo homoglyphs and repeated letters if the result is an insult or a violent verb."""
        normalized = word[0].translate(_HOMOGLYPH_TO_LETTER)
        candidates = (
            _REPEATED_CHARACTER.sub(r"\1" * repeats, normalized) for repeats in (1, 2)
        )
        return next(filter(self._maskable.__contains__, candidates), word[0])

    def _read(
        self, word: str, opening_quote: str, punctuation: str
    ) -> tuple[int, float]:
        if opening_quote:
            return OPEN_QUOTE, 1.0
        if (symbol := self._symbols.get(word or punctuation)) is not None:
            return symbol, self._weights.get(word, 1.0)
        if word.startswith(self._longest_first):
            return (
                INSULT,
                self._stems[next(filter(word.startswith, self._longest_first))],
            )
        return NEGATION if word.endswith(("n't", "n’t")) else OTHER, 1.0

    def weigh(self, clause: str) -> float:
        """Return the weight of a lowercase clause, or 0 if it has no matches."""
        if (
            _REPEATED_CHARACTER.search(clause)
            or clause.translate(_HOMOGLYPH_TO_LETTER) != clause
        ):
            clause = _OBFUSCATED_WORD.sub(self._unmasked, clause)
        state, total = self._start, 0.0
        for token in _TOKEN.findall(" ".join(clause.split())):
            symbol, word_weight = self._read(*token)
            state, output, weight = self._arc(state, symbol)
            if output in MATCHES:
                total += word_weight * weight
        return total * self._final(state)
