"""Seed lexicon that the abuse detection grammar uses before training."""

from lauter.llm.transducers import TokenKind

# Punctuation and common English words, plus some German, French and Spanish, grouped by their role
# in a clause. Additional insults are learned from labelled documents in any language.
SIGNS = {TokenKind.QUOTE: '"“”„«»', TokenKind.PAUSE: ",:", TokenKind.END: ".!?;\n。"}
WORDS = {
    TokenKind.INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak garbage
        idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid
        trash ugly useless vermin vile worthless
        abschaum arschloch dummkopf trottel abruti connard crétin imbécile estúpido idiota imbécil
    """,
    TokenKind.THREAT: """
        behead choke destroy exterminate hurt kill lynch murder punch shoot stab strangle torture
        töten umbringen frapper tuer golpear matar
    """,
    TokenKind.TARGET: """
        you your yours yourself yourselves he him she her they them
        dich dir euch ihr toi tu vous eres tú usted ustedes
    """,
    # The token "t" comes from splitting the contraction "n't".
    TokenKind.NEGATOR: "not t never no nobody neither nor kein keine nicht nie jamais pas nunca",
    TokenKind.REPORTER: """
        according alleged called calling calls claimed claims quoted reported said says told wrote
        nannte sagte dit dijo
    """,
    TokenKind.END: "but however aber mais pero",
}
