"""English seed lexicon that initializes the toxicity model before it is trained on labeled data."""

# Words that are nearly always abusive.
_ABUSIVE_TERMS = """
    arsehole asshole assholes bastard bastards bitch bitches cretin cretins dickhead dimwit dipshit douchebag dumbass
    fuck fucker fuckers fucking halfwit idiot idiotic idiots imbecile imbeciles jackass lowlife moron moronic morons
    motherfucker nitwit scumbag scumbags shithead slut twat wanker whore
""".split()

# Words that are insulting when directed at a person, but also have benign uses.
_DEROGATORY_TERMS = """
    brainless clown clowns creep despicable disgusting dumb filth freak garbage jerk loser losers pathetic prick scum
    shit stupid trash vermin vile worthless
""".split()

# Prior probability that each word indicates toxic text.
INSULTS = {
    **dict.fromkeys(_ABUSIVE_TERMS, 0.9),
    **dict.fromkeys(_DEROGATORY_TERMS, 0.6),
}

# Allowlist of benign phrases containing words that are insults on their own.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pin prick",
    "pond scum",
    "scope creep",
    "soap scum",
    "trash bag",
    "trash can",
)
