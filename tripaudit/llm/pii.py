"""Personal data replaced by surrogates of the same kind.

Found are e-mail addresses, phone numbers, card and account numbers, IP
addresses, secrets given to a named key, and names of people behind a title or
made of a known given name and a surname; the words of these names are then
replaced wherever else the text has them. Every surrogate depends on a secret
key and the value alone, so a value reads the same in all documents.

Distinct values stay distinct. Numbers and addresses go through a keyed
permutation of all numbers of their length, which cannot collide; check digits
are worked out anew, so a valid number stays valid and a wrong one wrong. Names
are put together from syllables, drawn from 2**44 of them, and e-mail addresses
and secrets from more. All steps are column expressions on the row itself:
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripaudit.llm.columns import let

#: What new names are made of by script: how a syllable may begin, go on and end, and endings for
#: women's and men's given names and for surnames and names that fit either.
SYLLABLES = {
    "latin": ("b d f g h k l m n p r s t v w z", "a e i o", ". l n r"),
    "cyrillic": ("б в г д ж з к л м н п р с т ф х", "а е и о", ". л н р"),
}
ENDINGS = {
    ("latin", "f"): "bia cia dia fia gia la lia ma mia na nia ra ria sa tia via",
    ("latin", "m"): "bert bin brand das dor fred gar kas lan mon mund nard nuel rik ton win",
    ("latin", "s"): "bach berg by dal feld field ford gaard ham land ley mann sen stein ter wood",
    ("cyrillic", "f"): "бия вия дия зия ка кия лия на ния рина рия сия тия фия хия ша",
    ("cyrillic", "m"): "бор вид дар дим кар лан лев мил мир нар рик рон слав тан тин фан",
    ("cyrillic", "s"): "баренко вченко денко женко зенко ленко лович менко навич ненко ренко рович сенко тенко фенко ченко",
}
TITLES = {"f": "Mrs Ms Miss Frau Señora Sra Madame Mme Госпожа", "m": "Mr Herr Señor Sr Monsieur Господин",
          "any": "Dr Prof Professor Doctor Doktor Доктор Профессор"}
#: Given names by which people are found.
GIVEN = {
    "f": "Alice Anna Clara Elena Emma Greta Helen Ingrid Julia Laura Louise Maria Martha Nora Sofia Teresa "
         "Анна Вера Дарья Елена Ирина Мария Нина Ольга Светлана Татьяна Abigail Adriana Agnes Aisha Alexandra Alicia Alison Amanda Amelia Amy Ana Andrea Angela Angelina Anita "
         "Ann Anne Annette Antonia Ashley Astrid Audrey Barbara Beatrice Bernadette Beth Betty Birgit Brenda "
         "Brigitte Camila Carla Carmen Carol Caroline Catherine Cecilia Charlotte Chloe Christina Christine Claire "
         "Claudia Cynthia Deborah Denise Diana Diane Donna Doris Dorothy Edith Eleanor Elisabeth Elizabeth Ellen "
         "Emily Erika Esther Eva Evelyn Fatima Florence Frances Francesca Gabriela Gloria Hannah Heather Heidi "
         "Helga Inés Irene Isabel Isabella Jacqueline Jane Janet Janice Jean Jennifer Jessica Joan Joanna Josephine "
         "Joyce Judith Judy Julie Karen Karin Katharina Katherine Kathleen Kelly Kimberly Laila Lena Linda Lisa Lucía "
         "Lucy Madison Margaret Margarita Marie Marilyn Marion Marta Mary Megan Melissa Mia Michelle Monica "
         "Monika Nadia Nancy Natalie Natasha Nicole Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca "
         "Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sophia Sophie Stephanie "
         "Susan Susanne Sylvia Tanya Theresa Ursula Valentina Vanessa Veronica Victoria Virginia Wendy Yolanda "
         "Yvonne Zoe Александра Анастасия Валентина Виктория Галина Екатерина Людмила Марина Надежда Наталья Юлия",
    "m": "Albert Anton Carlos Daniel Edward Felix George Henry James John Martin Oscar Paul Peter Robert Thomas "
         "Алексей Борис Виктор Дмитрий Иван Михаил Николай Олег Павел Сергей Aaron Abdul Adam Adrian Ahmed Alan Alejandro Alexander Ali Andreas Andrew André Andy Anthony Antonio "
         "Arthur Benjamin Bernard Bernd Brandon Brian Bruce Bruno Carl Charles Christian Christopher Craig David Dennis "
         "Diego Dieter Dietrich Donald Douglas Dylan Edgar Eduardo Enrique Eric Ernest Ethan Eugene Fernando "
         "Francisco François Frank Franz Frederick Gabriel Gary Gerald Gerhard Gregory Günter Hans Harold Harry "
         "Hassan Heinz Helmut Howard Hugo Ian Ibrahim Jack Jacob Jacques Jason Javier Jeffrey Jeremy Jerry Joe "
         "Johann Jonathan Jorge Joseph José Joshua Juan Justin Jürgen Karl Keith Kenneth Kevin Klaus Kurt Lars "
         "Lawrence Leon Liam Louis Lucas Luis Lukas Manuel Marco Marcus Mario Mark Markus Matthew Max Michael "
         "Michel Miguel Mike Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Noah Oliver Otto Pablo Patrick Pedro "
         "Philip Philippe Pierre Rafael Raj Ralph Raymond Ricardo Richard Roger Roland Ronald Roy Russell Ryan "
         "Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steven Terry Theodore Tim Timothy Tom Uwe "
         "Victor Vincent Walter Werner William Wolfgang Zachary Александр Андрей Антон Владимир Евгений Игорь "
         "Константин Максим Юрий",
}


def _any_of(words: set[str]) -> str:
    """A pattern of all words by their shared beginnings, so that a mismatch shows early."""
    rest: dict[str, set[str]] = {}
    for word in words:
        rest.setdefault(word[:1], set()).add(word[1:])
    return "(?:" + "|".join(letter + ("" if ends == {""} else _any_of(ends))
                            for letter, ends in sorted(rest.items(), reverse=True)) + ")"


#: Words that follow a given name in the name of a place.
PLACES = ("Airport Avenue Bay Beach Bridge Church City College County Falls Hall Hospital Hotel House Island Lake Park "
          "River Road School Square Station Street University")
#: Lower-case words within surnames.
PARTICLES = "van von der den de del della di da dos du la le ten ter zu bin ibn al el"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NAME = r"\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+|\p{Lu}['’]\p{Lu}[\p{L}\p{M}]++"
_LAST = rf"(?:(?:{'|'.join(PARTICLES.split())}) ){{0,3}}(?:{_NAME})"
_TITLE = "|".join(" ".join(TITLES.values()).split())
_KNOWN = {kind: {*names.split()} for kind, names in GIVEN.items()}
_GIVEN = _any_of({n for names in _KNOWN.values() for name in names for n in (name, name.upper())})
_IP = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}"
_CARD = r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})"
#: What is replaced. The parts tell themselves apart by their shape. Groups that repeat without
#: bound never give back what they took, so a text of any length is read without a deep stack.
ENTITY = "|".join([
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    r"(?<!\p{L})(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
    r"[\p{L}\p{N}+/_.~-]{8,}",
    _IP,
    rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f]{{0,3}}\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})"
    r"(?![\p{L}\p{N}:])",
    rf"(?<![\p{{L}}\p{{N}}]){_IBAN}(?![\p{{L}}\p{{N}}])",
    r"(?<![\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    r"(?<![\p{N}+.-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![\d-])",
    r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    rf"(?<!\d){_CARD}(?!\d)",
    rf"(?<!\p{{L}})(?:(?:{_TITLE})\.? ){{1,4}}{_LAST}(?: \p{{Lu}}\.)?(?: {_LAST})?",
    rf"(?<!\p{{L}}){_GIVEN}(?: \p{{Lu}}\.)? (?!(?i:{'|'.join(PLACES.split())})\b){_LAST}",
])


def _number(*parts: Column) -> Column:
    """A keyed 60-bit number."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 15), 16, 10).cast("long")


def _permuted(high: Column, low: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """Keyed permutation of the pairs ``high, low`` below ``sizes``: a Feistel network."""
    start = F.struct(high.alias("x"), low.alias("y"), sizes[0].alias("m"), sizes[1].alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, lambda s, r: F.struct(
        s["y"].alias("x"),
        F.pmod(s["x"] + _number(key, r.cast("string"), s["n"].cast("string"), s["y"].cast("string")),
               s["m"]).alias("y"), s["n"].alias("m"), s["m"].alias("n")))


def _shuffled(plain: Column, key: Column) -> Column:
    """Another string of as many digits."""
    half = F.floor(F.length(plain) / 2).cast("int")
    rest = F.length(plain) - half
    sizes = tuple(F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest))
    mixed = _permuted(F.substring(plain, F.lit(1), half).cast("long"),
                      F.substring(plain, half + 1, F.length(plain)).cast("long"), sizes, key)
    return let(mixed, lambda s: F.concat(F.lpad(s["x"].cast("string"), half, "0"),
                                         F.lpad(s["y"].cast("string"), rest, "0")))


def _filled(body: Column, new: Column) -> Column:
    """``body`` with its digits replaced by those of ``new``, one by one."""
    spots = F.sequence(F.lit(1), F.length(body))
    return let(new, lambda new: F.array_join(F.transform(spots, lambda i: F.when(
        F.substring(body, i, F.lit(1)).rlike(r"\d"),
        F.substring(new, F.length(F.regexp_replace(F.substring(body, F.lit(1), i), r"\D", "")), F.lit(1)),
    ).otherwise(F.substring(body, i, F.lit(1)))), ""))


def _digits(value: Column, key: Column) -> Column:
    """Other digits in the same places; a country code, like all other characters, stays."""
    fixed = F.length(F.regexp_extract(value, r"^(\+\d{1,3})(?=[ .(-])", 1))
    body = F.substring(value, fixed + 1, F.length(value))
    return F.concat(F.substring(value, F.lit(1), fixed),
                    _filled(body, _shuffled(F.regexp_replace(body, r"\D", ""), key)))


def _luhn(digits: Column) -> Column:
    """Sum of a card number's digits by the rule for its check digit, which is left out."""
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(F.transform(places, lambda i: let(
        F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (1 + i % 2), lambda d: d % 10 + F.floor(d / 10).cast("int"))),
        F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    """Another card number; its check digit is right if the old one is."""
    plain = F.regexp_replace(value, r"\D", "")
    body = F.substring(plain, F.lit(1), F.length(plain) - 1)
    last = F.substring(plain, -1, 1).cast("int")
    return _filled(value, let(_shuffled(body, key), lambda new: F.concat(new, F.pmod(
        last + _luhn(body) - _luhn(new), F.lit(10)).cast("string"))))


def _mod97(account: Column) -> Column:
    """Remainder of an account number, check digits left out, with letters counting from 10."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 2))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97) * 100 % 97


def _account(value: Column, key: Column) -> Column:
    """Another account number of the same country; its check digits are right if the old ones are."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    body = F.substring(plain, F.lit(5), F.length(plain))
    check = F.substring(plain, 3, 2).cast("int")
    digits = F.regexp_replace(body, r"\D", "")
    new = F.when(F.length(digits) > 1, _filled(body, _shuffled(digits, key))).otherwise(body)
    renewed = let(F.concat(F.substring(plain, 1, 4), new), lambda full: let(
        F.pmod(check + _mod97(plain) - _mod97(full), F.lit(97)), lambda c: F.concat(
            F.substring(full, 1, 2), F.lpad(F.when(c < 2, c + 97).otherwise(c).cast("string"), 2, "0"),
            F.substring(full, F.lit(5), F.length(full)))))
    spots = F.sequence(F.lit(1), F.length(value))
    return let(renewed, lambda r: F.array_join(F.transform(spots, lambda i: F.when(
        F.substring(value, i, F.lit(1)) == " ", " ").otherwise(F.substring(r, F.length(F.replace(
            F.substring(value, F.lit(1), i), F.lit(" "), F.lit(""))), F.lit(1)))), ""))


def _address(value: Column, key: Column) -> Column:
    """Another IP address."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    half = [F.get(parts, F.lit(i)) * 256 + F.get(parts, F.lit(i + 1)) for i in (0, 2)]
    size = F.lit(65536).cast("long")
    return let(_permuted(*half, (size, size), key), lambda s: F.concat_ws(".", *(
        part.cast("string") for h in (s["x"], s["y"]) for part in (F.floor(h / 256), h % 256))))


def _letters(value: Column, key: Column, n: int) -> Column:
    """``n`` letters drawn by the value."""
    digest = F.sha2(F.concat_ws("\u0001", key, value), 256)
    return F.translate(F.substring(digest, 1, n), "0123456789abcdef", "bdfghklmnprstvwa")


def _mail(value: Column, key: Column) -> Column:
    """Another address; addresses of one domain stay together, under a reserved domain."""
    value = F.lower(value)
    user, domain = (F.substring_index(value, "@", n) for n in (1, -1))
    number = F.regexp_extract(user, r"\d+$", 0)
    drawn = F.lpad(F.pmod(_number(key, value), F.lit(10 ** 9)).cast("string"), 9, "0")
    return F.concat(_letters(value, key, 14), F.substring(drawn, F.lit(1), F.length(number)),
                    F.lit("@"), _letters(domain, key, 8), F.lit(".example.com"))


def _hexadecimal(value: Column, key: Column) -> Column:
    """Another IP address of the long kind: other hexadecimal digits in the same places."""
    digits = F.sha2(F.concat_ws("\u0001", key, F.lower(value)), 256)
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(
        F.substring(digits, i + 1, F.lit(1)))), "")


def _secret(value: Column, key: Column) -> Column:
    """The same key name with another value of the same length and alphabet."""
    name = F.regexp_extract(value, r"^[^=:]*[=:]\s*[\"']?", 0)
    held = F.substring(value, F.length(name) + 1, F.length(value))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(held) / 64).cast("int")),
                         lambda i: F.sha2(F.concat_ws("\u0001", key, held, i.cast("string")), 256))
    hexes = F.substring(F.array_join(blocks, ""), F.lit(1), F.length(held))
    return F.concat(name, F.when(held.rlike("^[0-9a-f]+$"), hexes)
                    .when(held.rlike("^[0-9A-F]+$"), F.upper(hexes))
                    .otherwise(F.translate(hexes, "0123456789abcdef", "0369bhknqtwADGMX")))


def _people(found: Column) -> Column:
    """The words of the names in the found entities, each once; titles, particles and initials stay out."""
    names = F.filter(found, lambda e: e.rlike(r"^\p{L}[^\d@=:]*$"))
    words = F.flatten(F.transform(names, lambda e: F.split(F.regexp_replace(e, rf"^(?:(?:{_TITLE})\.? ){{1,4}}", ""), " ")))
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.rlike(r"^\p{Lu}.*[^.]$"))))


def new_name(word: Column, key: Column) -> Column:
    """The surrogate of a given name or surname: the same in every text, whatever stands beside it.

    It has the script, the gender (where the name tells it) and the case of the
    old one.
    """
    name = F.initcap(F.lower(word))
    script = F.when(word.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    kind = F.when(name.rlike(f"^{_any_of(_KNOWN['f'])}$"), "f").when(
        name.rlike(f"^{_any_of(_KNOWN['m'])}$"), "m").otherwise("s")

    def made(number: Column) -> Column:
        def pick(parts: str, shift: int) -> Column:
            parts = parts.replace(".", "").split(" ")
            place = F.shiftrightunsigned(number, shift).bitwiseAND(F.lit(len(parts) - 1))
            return F.get(F.array(*map(F.lit, parts)), place.cast("int"))

        begun = {s: F.concat(*(pick(part, 8 * i + at) for i in range(5) for part, at in zip(parts, (0, 4, 6))))
                 for s, parts in SYLLABLES.items()}
        whole = F.lit(None).cast("string")
        for (s, k), endings in ENDINGS.items():
            whole = F.when((script == s) & (kind == k), F.concat(begun[s], pick(endings, 40))).otherwise(whole)
        return whole

    new = let(_number(key, F.lower(word)), made)
    return F.when((word == F.upper(word)) & (F.length(word) > 1), F.upper(new)).otherwise(F.initcap(new))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text",
                          found: str | None = "n_entities") -> DataFrame:
    """Replace personal data in whole texts and add the number of places that changed.

    A null text stays null and an empty one empty, both with 0 places; texts
    without personal data stay as they are to the letter. A column already
    named ``found`` is replaced; without a name, no column is added.
    """
    secret = F.lit(key)

    def renamed(word: Column) -> Column:
        return F.coalesce(F.try_element_at("renamed", word), word)

    def renamed_in(part: Column) -> Column:
        """Text between entities, with the names that the text's entities hold replaced."""
        mentions = F.transform(F.regexp_extract_all(part, F.col("names"), F.lit(0)), renamed)
        return F.array_join(F.flatten(F.zip_with(
            F.split(part, F.col("names"), -1), mentions,
            lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    def surrogate(e: Column) -> Column:
        return F.when(e.contains("@"), _mail(e, secret)) \
            .when(e.rlike("^[0-9A-Fa-f:]+$") & e.contains(":"), _hexadecimal(e, secret)) \
            .when(e.rlike("[=:]"), _secret(e, secret)) \
            .when(e.rlike(f"^{_OCTET}(?:\\.{_OCTET}){{3}}$"), _address(e, secret)) \
            .when(e.rlike(f"^{_CARD}$"), _card(e, secret)) \
            .when(e.rlike(f"^{_IBAN}$"), _account(e, secret)) \
            .when(e.rlike(r"\d"), _digits(e, secret)) \
            .otherwise(F.array_join(F.transform(F.split(e, " "), renamed), " "))

    # The row travels as one column, so that no name of its own can clash with a step's.
    out = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                      F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("found"))
    some = F.size("found") > 0
    out = out.withColumn("people", F.when(some, _people(F.col("found"))))
    out = out.withColumn("renamed", F.when(F.size("people") > 0, F.map_from_arrays(
        "people", F.transform("people", lambda w: new_name(w, secret)))))
    out = out.withColumn("new", F.when(some, F.transform("found", surrogate)))
    # Backwards, so that a double name comes before its first part.
    words = F.reverse("people")
    out = out.withColumn("names", F.when(F.size("people") > 0, F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))))
    out = out.withColumn("between", F.when(some, F.split("text", ENTITY, -1)))
    mentions = F.when(F.col("names").isNotNull(), F.aggregate(
        "between", F.lit(0), lambda n, part: n + F.regexp_count(part, F.col("names")))).otherwise(0)
    between = F.when(F.col("names").isNotNull(), F.transform("between", renamed_in)).otherwise(F.col("between"))
    joined = F.array_join(F.flatten(F.zip_with(
        between, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = (F.greatest(F.size("found"), F.lit(0)) + mentions).cast("long")
    return out.select(
        *(F.when(some, joined).otherwise(F.col("text")).alias(c) if c == text
          else F.col("row")[c].alias(c) for c in docs.columns if c != found),
        *([changed.alias(found)] if found else []))
