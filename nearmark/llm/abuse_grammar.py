"""A grammar for scoring abusive clauses, composed from five weighted transducers over word classes.

The first two emit weighted events for insults and threats. The negation and reported-speech transducers subtract
most of an event's weight and remove the event, and the last adds weight if a remaining event targets a person. A
comma ends every open scope except a quotation.
"""

from __future__ import annotations

from functools import reduce

from nearmark.llm.transducers import Transducer

# The transducer alphabet: word classes, followed by punctuation, the end marker and event symbols.
(
    OTHER,
    INSULT,
    RUDE,
    INTENSIFIER,
    INTENT,
    OWN_INTENT,
    VIOLENCE,
    DEATH,
    NEGATOR,
    REPORTING,
) = range(10)
SPEAKER, ADDRESSEE, REFLEXIVE, POSSESSIVE, THIRD_SUBJECT, THIRD_OBJECT = range(10, 16)
COMMA, QUOTE, END, ABUSE, THREAT = range(16, 21)
NUM_SYMBOLS = 21
TRIGGERS = (INSULT, RUDE, VIOLENCE, DEATH)
PERSONS = (ADDRESSEE, REFLEXIVE, POSSESSIVE, THIRD_SUBJECT, THIRD_OBJECT)

# English lexicon, keyed by word class.
GRAMMAR_WORDS = {
    INTENSIFIER: "absolute bloody complete damn really such total utter",
    INTENT: "deserve deserves go going gonna shall should want will",
    OWN_INTENT: "i'll we'll",
    VIOLENCE: "hurt kill murder punch shoot stab strangle",
    DEATH: "die",
    NEGATOR: "ain't aren't don't hardly isn't never no nobody not wasn't won't wouldn't",
    REPORTING: "alleged called claimed claims quoted reported said says shouted told wrote",
    SPEAKER: "i i'm i've we we're we've",
    ADDRESSEE: "u you you're",
    REFLEXIVE: "yourself yourselves",
    POSSESSIVE: "your",
    THIRD_SUBJECT: "he she they",
    THIRD_OBJECT: "her him them",
}
# Common English insults, used when there is no labeled training data.
COMMON_INSULTS = {
    INSULT: "asshole bastard cretin dimwit dumbass idiot idiots imbecile jackass moron morons scum scumbag",
    RUDE: "clown coward creep disgusting dumb filth fool jerk liar loser losers pathetic stupid trash ugly worthless",
}
WEIGHT_OF_INSULT = 1.0
WEIGHT_OF_RUDENESS = 0.7
WEIGHT_OF_THREAT = 1.0
INTENSIFIER_WEIGHT = 0.1
TARGET_WEIGHTS = {ABUSE: 1.0, THREAT: 2.0}
NEGATION_DISCOUNTS = {ABUSE: 0.7, THREAT: 1.0}
REPORTED_SPEECH_DISCOUNTS = {ABUSE: 0.6, THREAT: 0.7}
# Scope of an intent and of a negation, in words.
REACH_OF_INTENT, REACH_OF_NEGATION = 3, 4

Transition = tuple[object, int, float]


def _insult_transition(is_intensified: bool, symbol: int) -> Transition:
    if symbol in (INSULT, RUDE):
        weight = WEIGHT_OF_INSULT if symbol == INSULT else WEIGHT_OF_RUDENESS
        return True, ABUSE, weight + INTENSIFIER_WEIGHT * is_intensified
    return symbol == INTENSIFIER, symbol, 0.0


def _threat_transition(state: tuple[int | None, int, bool], symbol: int) -> Transition:
    """Detect intended or commanded violence against a person, and death wishes aimed at the addressee.

    Each clause segment starts with no subject and a one-word intent scope, so its first word counts as an imperative.
    """
    subject, reach, expects_object = state
    extra_targets = {None: (REFLEXIVE,), SPEAKER: (POSSESSIVE,)}.get(subject, ())
    is_attack = expects_object and symbol in (ADDRESSEE, THIRD_OBJECT, *extra_targets)
    if is_attack or (symbol == DEATH and reach > 1 and subject in (None, ADDRESSEE)):
        return (OTHER, 0, False), THREAT, WEIGHT_OF_THREAT
    if symbol in (COMMA, QUOTE, END):
        return (None, 1, False), symbol, 0.0
    if symbol in (INTENT, OWN_INTENT):
        return (
            (SPEAKER if symbol == OWN_INTENT else subject, REACH_OF_INTENT, False),
            symbol,
            0.0,
        )
    if symbol == VIOLENCE:
        return (subject, 0, reach > 0), symbol, 0.0
    if symbol in (SPEAKER, ADDRESSEE):
        subject = symbol
    elif subject is None or symbol == THIRD_SUBJECT:
        subject = OTHER
    return (subject, max(reach - 1, 0), False), symbol, 0.0


def _negation_transition(reach: int, symbol: int) -> Transition:
    if reach and symbol in NEGATION_DISCOUNTS:
        return reach, OTHER, -NEGATION_DISCOUNTS[symbol]
    return (
        {NEGATOR: REACH_OF_NEGATION, COMMA: 0, END: 0}.get(symbol, max(reach - 1, 0)),
        symbol,
        0.0,
    )


def _reported_speech_transition(
    state: tuple[int, bool, bool], symbol: int
) -> Transition:
    """Discount events in quotations or after a reporting verb and its optional comma, except after "I said" etc."""
    previous, is_reported, is_quoted = state
    if (is_reported or is_quoted) and symbol in REPORTED_SPEECH_DISCOUNTS:
        return (
            (OTHER, is_reported, is_quoted),
            OTHER,
            -REPORTED_SPEECH_DISCOUNTS[symbol],
        )
    if symbol == REPORTING:
        is_reported = previous != SPEAKER
    elif symbol == END or (symbol == COMMA and previous != REPORTING):
        is_reported = False
    tracked_symbol = symbol if symbol in (SPEAKER, REPORTING) else OTHER
    return (tracked_symbol, is_reported, is_quoted != (symbol == QUOTE)), symbol, 0.0


def _target_transition(has_target: bool, symbol: int) -> Transition:
    """Add weight to targeted events. A threat targets its object; an insult targets a person mentioned before it."""
    if symbol in TARGET_WEIGHTS:
        return False, symbol, TARGET_WEIGHTS[symbol] * (has_target or symbol == THREAT)
    return symbol in PERSONS or (has_target and symbol not in (COMMA, END)), symbol, 0.0


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: (None, 1, False),
        _negation_transition: 0,
        _reported_speech_transition: (OTHER, False, False),
        _target_transition: False,
    }
    return [
        Transducer.of(state, NUM_SYMBOLS, transition)
        for transition, state in initial_states.items()
    ]


def clause_grammar() -> Transducer:
    """Compose the cascade. A clause's score is the path weight of its word classes followed by ``END``."""
    return reduce(Transducer.then, build_cascade())
