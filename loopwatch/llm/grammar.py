"""A pattern grammar for detecting verbal attacks.

A lexicon maps words to symbols. The insult and threat transducers each mark one attack in a clause. The target,
negation and reported-speech transducers then weight it by its context. All five are composed into one transducer.
"""

import re
from collections.abc import Collection, Iterator

import ahocorasick

from loopwatch.llm.transducers import Arc, Reading, Transducer, Weight

PLAIN, TARGET, INTENT, NEGATION, REPORT, QUOTE, PAUSE = (
    "plain target intent negation report quote pause".split()
)
INSULT = "insult"
HARM = "harm"
LATE_HARM = "late harm"
ATTACK = "attack"
_CONTEXT = (PLAIN, TARGET, INTENT, NEGATION, REPORT, QUOTE, PAUSE)
_ALPHABET = (*_CONTEXT, INSULT, HARM, LATE_HARM, ATTACK)

# Default context multipliers for an attack's weight, before training on labels.
CONTEXT_WEIGHTS = {
    "<aimed>": 1.6,
    "<negated>": 0.2,
    "<reported>": 0.3,
    "<unintended>": 0.5,
}

# English, German, French and Spanish function words, plus punctuation, keyed by grammar symbol.
_QUOTES = '"“”„«»'
_FUNCTION_WORDS = {
    TARGET: "you you're your yourself him her them du dich dir euch tu te toi vous eres usted ustedes",
    INTENT: "i'll we'll will gonna going shall werde werden vais allons voy vamos",
    NEGATION: "not never no nobody isn't aren't wasn't don't doesn't didn't won't wouldn't "
    "nicht kein keine nie pas jamais nunca",
    REPORT: "said says called calls wrote told claimed shouted sagte nannte schrieb dit disait dijo llamó",
    QUOTE: " ".join(_QUOTES),
    PAUSE: ", : but aber mais pero",
}
# Seed lexicon of insults, available without labelled data.
KNOWN_INSULTS = tuple(
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid "
    "arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil".split()
)
# Verbs of violence. English verbs precede their object; German, French and Spanish infinitives follow it.
_VERBS = {
    HARM: "beat destroy hurt kill murder punch shoot stab strangle",
    LATE_HARM: "erschießen erstechen erwürgen töten umbringen verprügeln "
    "étrangler frapper poignarder tuer apuñalar estrangular golpear matar",
}

HARM_VERBS = {
    verb: symbol for symbol, verbs in _VERBS.items() for verb in verbs.split()
}
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in _FUNCTION_WORDS.items() for word in words.split()
}
STEM_LENGTHS = range(3, 9)
# Window sizes in tokens: lookbehind for a target, negation or intent, and lookahead for an object.
_REACH, _OBJECT_REACH = 4, 2

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(rf"{WORD.pattern}|[,:{_QUOTES}]")
_CLAUSE = re.compile(r"[^.!?;\n]+|\n")


def normalize_text(text: str) -> str:
    """Lowercase `text` and normalize apostrophes, preserving its length."""
    return text.replace("İ", "I").replace("’", "'").lower()


def candidate_lexicon_entries(word: str) -> list[str]:
    """Return the lexicon entries that would match `word`: the word itself and its stems with a ``*`` wildcard."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class ClauseMatcher:
    """Matches clauses against the attack grammar using a lexicon of insults."""

    def __init__(self, insults: Collection[str]):
        self._insults = frozenset(insults)
        self._grammar = attack_grammar()
        self._attack_words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in (*insults, *HARM_VERBS):
            self._attack_words.add_word(entry.removesuffix("*"))
        self._attack_words.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, set[Weight]]]:
        """Yield the start, end and path weights of each clause the grammar accepts, including repeated clauses."""
        text = normalize_text(text)
        in_quote = False
        parse_cache = {}
        for clause in _CLAUSE.finditer(text) if self._may_attack(text) else ():
            clause_text = '"' * in_quote + clause[0].strip()
            if clause_text not in parse_cache and self._may_attack(clause_text):
                parse_cache[clause_text] = self._grammar.path_weights(
                    map(self._readings, _TOKEN.findall(clause_text))
                )
            if weights := parse_cache.get(clause_text):
                yield *clause.span(), weights
            # A quotation can span clauses, but not lines.
            in_quote = (
                clause[0] != "\n" and sum(map(clause_text.count, _QUOTES)) % 2 == 1
            )

    def _may_attack(self, text: str) -> bool:
        """Return whether `text` contains a lexicon entry. No path accepts without one, so other text is not parsed."""
        return next(self._attack_words.iter(text), None) is not None

    def _readings(self, token: str) -> list[Reading]:
        readings: list[Reading] = [(_WORD_TO_SYMBOL.get(token, PLAIN), ())]
        readings += [
            (INSULT, (entry,))
            for entry in candidate_lexicon_entries(token)
            if entry in self._insults
        ]
        if token in HARM_VERBS:
            readings.append((HARM_VERBS[token], (harm_weight(token),)))
        return readings


def harm_weight(verb: str) -> str:
    return f"{verb}!"


def attack_grammar() -> Transducer:
    """Build the transducer (insult ∪ threat) ∘ target ∘ negation ∘ reported speech."""
    insult = Transducer.build(_ALPHABET, False, _insult_arcs, accepts=bool)
    threat = Transducer.build(
        _ALPHABET, ("verb", 0), _threat_arcs, accepts=lambda state: state[0] == "done"
    )
    threat = threat.union(
        Transducer.build(
            _ALPHABET,
            (False, 0, 0),
            _verb_final_threat_arcs,
            accepts=lambda state: state[0],
        )
    )
    target = Transducer.build(_ALPHABET, (False, 0), _target_arcs)
    negation = Transducer.build(_ALPHABET, 0, _negation_arcs)
    reported_speech = Transducer.build(_ALPHABET, (False, False), _reported_speech_arcs)
    return insult.union(threat).then(target).then(negation).then(reported_speech)


def _insult_arcs(marked: bool, symbol: str) -> Iterator[Arc]:
    """Mark exactly one insult as the attack."""
    if symbol in _CONTEXT:
        yield marked, symbol, ()
    elif symbol == INSULT and not marked:
        yield True, ATTACK, ()


def _threat_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Mark one verb of violence whose object is a person, downweighting it if no intent word precedes it."""
    expected, reach = state
    if expected == "verb" and symbol == HARM:
        yield ("object", _OBJECT_REACH), ATTACK, () if reach else ("<unintended>",)
    elif symbol not in _CONTEXT:
        return
    elif expected == "verb":
        yield ("verb", _REACH if symbol == INTENT else max(reach - 1, 0)), symbol, ()
    elif expected == "done" or symbol == TARGET:
        yield ("done", 0), symbol, ()
    elif reach > 1 and symbol != PAUSE:
        yield ("object", reach - 1), symbol, ()


def _verb_final_threat_arcs(state: tuple[bool, int, int], symbol: str) -> Iterator[Arc]:
    """Like `_threat_arcs`, for a verb that follows its target. The intent word may come before or between them."""
    marked, target_reach, intent_reach = state
    if symbol == LATE_HARM and target_reach:
        yield (True, 0, 0), ATTACK, () if intent_reach else ("<unintended>",)
    elif symbol not in _CONTEXT:
        return
    elif marked or symbol == PAUSE:
        yield (marked, 0, 0), symbol, ()
    else:
        target_reach = _REACH if symbol == TARGET else max(target_reach - 1, 0)
        yield (
            False,
            target_reach,
            _REACH if symbol == INTENT else max(intent_reach - 1, 0),
        ), symbol, ()


def _target_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Weight an attack that has a target shortly before or after it."""
    seen_attack, reach = state
    if symbol == ATTACK:
        yield (True, 0 if reach else _OBJECT_REACH), symbol, ("<aimed>",) * (reach > 0)
    elif symbol == TARGET:
        yield (seen_attack, 0 if seen_attack else _REACH), symbol, ("<aimed>",) * (
            seen_attack and reach > 0
        )
    else:
        yield (seen_attack, max(reach - 1, 0)), symbol, ()


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Weight an attack within the scope of a negation. A pause or a second negation ends the scope."""
    if symbol == NEGATION:
        yield 0 if reach else _REACH, symbol, ()
    else:
        yield 0 if symbol == PAUSE else max(reach - 1, 0), symbol, ("<negated>",) * (
            symbol == ATTACK and reach > 0
        )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Weight an attack that follows a reporting verb or appears in quotation marks."""
    is_reported, in_quote = state
    weight = ("<reported>",) * (symbol == ATTACK and (is_reported or in_quote))
    yield (
        is_reported or symbol == REPORT,
        in_quote != (symbol == QUOTE),
    ), symbol, weight
