"""A weighted grammar for detecting abusive clauses, composed of seven transducers over token classes.

The speaker transducer distinguishes first-person statements from predictions or reports about others.
The insult, command and threat transducers detect abuse. The target transducer increases the weight of targeted
insults, and the negation and reported-speech transducers reduce the weight of negated or quoted abuse.
Every transducer resets at the end of a clause, except inside a quotation.
"""

from functools import reduce

from billrelay.llm.transducers import Arc, Transducer

WORD = "word"
STOP = "stop"
PAUSE = "pause"
QUOTE = "quote"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
VIOLENCE = "violence"
EVERYDAY_NOUN = "everyday noun"
URGING = "urging"
SELF = "self"
POSSESSIVE = "possessive"
LINK = "link"
SPEAKER = "speaker"
FUTURE = "future"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
#: Output symbols that the grammar emits on a match.
ABUSE, AIMED_ABUSE, THREAT, POSSIBLE_ABUSE = FINDINGS = (
    "abuse",
    "aimed abuse",
    "threat",
    "possible abuse",
)

# The tokens of each class, in English, German, French and Spanish.
_TOKENS = {
    STOP: ". ! ? ;",
    PAUSE: ", : but aber sondern mais pero sino",
    QUOTE: '" “ ” „ « »',
    INSULT: """asshole bastard bitch cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        escoria estúpido gilipollas idiota imbécil""",
    EVERYDAY_NOUN: "clown garbage trash vermin müll ordure basura payaso",
    INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter espèce maldito pedazo",
    SPEAKER: "i i'm we we're ich wir je j'ai",
    FUTURE: "will going werden",
    INTENT: "i'll we'll gonna werde vais allons voy vamos",
    VIOLENCE: """beat hurt kill murder shoot stab strangle
        erschießen töten umbringen frapper tuer golpear matar""",
    TARGET: "you you're du dich dir euch tu toi te vous eres usted",
    SELF: "yourself yourselves",
    POSSESSIVE: "your",
    LINK: "are were a an such so bist seid ein eine es êtes un une una",
    URGING: "go just please should",
    NEGATION: """not never no nobody isn't aren't wasn't don't won't wouldn't
        nicht nie kein keine pas jamais nunca""",
    REPORT: """said says wrote called shouted yelled claimed quoted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
}
TOKEN_CLASSES = {
    token: symbol for symbol, tokens in _TOKENS.items() for token in tokens.split()
}
ALPHABET = (WORD, *_TOKENS, *FINDINGS)

#: Number of following tokens that a trigger word affects. Below, ``left`` counts the tokens left in this window.
_CONTEXT_WINDOW_TOKENS = 4
_INTENSIFIED = 1.5
_AIMED = 2.0
_THREATENED = 2.0
_DENIED = 0.1
_REPORTED = 0.2


def _countdown(left: int, symbol: str, trigger_symbol: str) -> int:
    return (
        _CONTEXT_WINDOW_TOKENS
        if symbol == trigger_symbol
        else 0 if symbol == STOP else max(0, left - 1)
    )


def _speaker_transition(left: int, symbol: str) -> Arc:
    """Treat a future marker shortly after "I" or "we" as intent, and ignore a reporting verb directly after them."""
    if symbol == FUTURE and left:
        return 0, INTENT, 1.0
    if symbol == REPORT and left == _CONTEXT_WINDOW_TOKENS:
        return 0, WORD, 1.0
    keeps_context = symbol in (SPEAKER, WORD, LINK, URGING, INTENSIFIER, NEGATION)
    return _countdown(left, symbol, SPEAKER) if keeps_context else 0, symbol, 1.0


def _insult_transition(is_intensified: bool, symbol: str) -> Arc:
    """Tag insults as abuse, with a higher weight directly after an intensifier or another insult."""
    if symbol in (INSULT, EVERYDAY_NOUN):
        return (
            symbol == INSULT,
            ABUSE if symbol == INSULT else POSSIBLE_ABUSE,
            _INTENSIFIED if is_intensified else 1.0,
        )
    return symbol == INTENSIFIER, symbol, 1.0


def _command_transition(state: str, symbol: str) -> Arc:
    """Tag a threat when a violent verb starts a clause or follows an urging word, and its object is "yourself"."""
    if symbol == SELF:
        return (
            ("inside", THREAT, _THREATENED)
            if state == "commanding"
            else ("inside", TARGET, 1.0)
        )
    if symbol == VIOLENCE and state == "opening":
        return "commanding", symbol, 1.0
    return (
        "opening" if symbol in (STOP, PAUSE, QUOTE, URGING) else "inside",
        symbol,
        1.0,
    )


def _threat_transition(state: tuple[int, str | None], symbol: str) -> Arc:
    """Tag a threat when an intent marker is followed by a violent verb and a target, in either order."""
    left, seen_symbol = state
    if left and symbol in (VIOLENCE, TARGET):
        return (
            ((0, None), THREAT, _THREATENED)
            if seen_symbol not in (None, symbol)
            else ((_CONTEXT_WINDOW_TOKENS, symbol), symbol, 1.0)
        )
    left = _countdown(left, symbol, INTENT)
    return (left, seen_symbol if left else None), symbol, 1.0


def _target_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Tag abuse shortly after a second-person word as targeted. Everyday nouns must describe the addressee to count."""
    left, describes_target = state
    if (left and symbol == ABUSE) or (describes_target and symbol == POSSIBLE_ABUSE):
        return state, AIMED_ABUSE, _AIMED
    left = (
        _CONTEXT_WINDOW_TOKENS
        if symbol == POSSESSIVE
        else _countdown(left, symbol, TARGET)
    )
    return (
        (
            left,
            symbol == TARGET
            or (describes_target and symbol in (LINK, INTENSIFIER, NEGATION)),
        ),
        symbol,
        1.0,
    )


def _negation_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Down-weight matches shortly after a negation, up to the next comma or "but". Direct name-calling is exempt."""
    left, is_direct_address = state
    if (
        left
        and symbol in FINDINGS
        and not (is_direct_address and symbol == AIMED_ABUSE)
    ):
        return (left, False), symbol, _DENIED
    left = (
        0
        if symbol == PAUSE
        else left if symbol == LINK else _countdown(left, symbol, NEGATION)
    )
    is_direct_address = symbol == TARGET or (
        is_direct_address and symbol in (INTENSIFIER, AIMED_ABUSE)
    )
    return (left, bool(left) and is_direct_address), symbol, 1.0


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Down-weight matches after a reporting verb, for the rest of the clause and any quotation it introduces."""
    weight = _REPORTED if state != "own" and symbol in FINDINGS else 1.0
    transitions = {
        ("own", REPORT): "reported",
        ("reported", STOP): "own",
        ("reported", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    return transitions.get((state, symbol), state), symbol, weight


#: (initial state, transition function) pairs in composition order. Each machine reads the previous one's output.
STATE_MACHINES = (
    (0, _speaker_transition),
    (False, _insult_transition),
    ("opening", _command_transition),
    ((0, None), _threat_transition),
    ((0, False), _target_transition),
    ((0, False), _negation_transition),
    ("own", _reported_speech_transition),
)


def build_abuse_transducer() -> Transducer:
    """Compose the seven state machines into a single transducer."""
    return reduce(
        Transducer.then,
        (
            Transducer.explore(ALPHABET, initial_state, transition)
            for initial_state, transition in STATE_MACHINES
        ),
    )
