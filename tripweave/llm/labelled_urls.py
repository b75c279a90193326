"""A table of labelled URLs, made of words common in host names, from which the URL filter learns; and the filter over all pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm import url_filter
from tripweave.session import table_path

# Words common in host names, by kind of site; written from general knowledge, not from the pages that are judged.
BLOCKED = {
    "gambling": "casino poker roulette blackjack jackpot slots betting bet bets bookmaker wager lottery lotto bingo baccarat craps "
                "gamble gambling sportsbook odds spins dice vegas",
    "adult": "porn porno sex sexy xxx nude nudes naked adult erotic erotica webcam camgirls escort escorts milf fetish hentai hookup "
             "strip lust horny singles dating",
    "medicines": "viagra cialis levitra pills pill pharmacy meds tablets steroids xanax tramadol valium ambien phentermine slimming "
                 "weightloss diet detox botox enlargement prescription rx cbd",
    "loans": "loan loans payday cash credit debt refinance mortgage lender borrow money advance insurance quotes",
    "riches": "bitcoin crypto forex profit profits rich millionaire income earn earnings investment trading binary giveaway airdrop "
              "doubler passive",
    "prizes": "prize prizes winner winners win reward rewards giftcard voucher coupon coupons sweepstakes lucky claim bonus survey deals",
    "advertising": "ads adserver advert adverts adclick banner banners popup popunder click clicks clicktrack tracker tracking track "
                   "pixel affiliate sponsor doubleclick impressions retarget syndication",
    "link spam": "seo backlinks backlink links linkbuilding pagerank traffic followers likes autoblog doorway spinner scraper redirect "
                 "parked",
    "piracy": "warez crack cracked keygen serials torrent torrents pirate nulled hacks cheats cheat unlocker freedownload fullmovie "
              "streamfree activator",
    "counterfeits": "replica replicas rolex gucci vuitton outlet handbags knockoff fakes wholesale sneakers discount cheap sale",
    "fraud": "login signin verify verification account secure update suspended unlock webscr wallet refund billing antivirus cleaner "
             "virusalert toolbar malware",
}
ALLOWED = {
    "learning": "school university college academy institute library lecture course student teacher education kindergarten faculty "
                "campus archive museum encyclopedia dictionary grammar language",
    "science": "science physics chemistry biology astronomy geology mathematics statistics botany zoology ecology climate laboratory "
               "research journal medicine genetics telescope ocean fossil",
    "news": "news times herald tribune gazette daily post press chronicle observer magazine review radio television broadcast weekly "
            "reporter editor bulletin",
    "government": "government ministry council parliament court police embassy city town village county district region state "
                  "municipal election senate treasury customs passport",
    "health": "hospital clinic doctor nurse dentist surgery health patient therapy pediatric cardiology optician veterinary ambulance "
              "wellness care",
    "home": "garden gardening kitchen cooking recipes baking bread furniture carpentry knitting sewing painting plumbing interior "
            "flowers vegetables orchard farm tools",
    "arts": "music orchestra theatre opera gallery film cinema photography poetry literature novel books author ballet sculpture "
            "ceramics design architecture choir piano guitar",
    "sport": "football soccer cricket tennis rugby hockey basketball cycling running swimming rowing skiing climbing chess athletics "
             "marathon stadium league gymnastics",
    "travel": "travel hotel airport railway train bus ferry harbour island mountain hiking camping beach lake river forest map maps "
              "weather tourism hostel",
    "technology": "software computer linux database network server compiler python java programming developer docs documentation "
                  "opensource electronics robotics engineering hardware wiki forum",
    "trades": "bakery restaurant cafe brewery winery bookshop grocery builders architects lawyers accountants consulting logistics "
              "printing textiles steel energy solar water motors",
    "community": "church charity foundation volunteers society association heritage history genealogy family parents scouts youth "
                 "neighbours animals birds dogs horses nature peace",
    "people": "anderson baker campbell davies edwards fischer garcia hansen ivanov johnson kowalski larsen martinez nguyen olsen "
              "peterson quinn rossi schmidt tanaka ueda vandenberg williams yilmaz zimmermann maria thomas katharina henrik",
    "places": "amsterdam birmingham chicago dublin edinburgh florence geneva hamburg istanbul jakarta kyoto lisbon madrid nairobi oslo "
              "prague quebec rotterdam stockholm toronto utrecht vienna warsaw yorkshire zurich bavaria tuscany oregon",
}
# Words that sites of both verdicts have in their names; they should not decide.
SHARED = ("online best free top my the new world club shop store web net site home house center group live now today 24 365 pro plus "
          "first super easy fast big great hot good one go get all your").split()
NAMES_PER_WORD = 14
# Most sites are called by a name that is no word at all, which is no reason to block them.
COINED_NAMES = 2_000
ONSETS = "b br c ch cl d dr f fl g gr h j k l m n p pr qu r s sh st t th tr v w y z".split()
RHYMES = "a e i o u y an en in on un ar er or ir al el il ol as es is os us at et it ot am em ack ell ing ion ent ard".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Each word under ``NAMES_PER_WORD`` host names: alone, or joined to another word of its kind or to a shared one.

    ``COINED_NAMES`` more, put together from syllables, are allowed.

    Hosts lie under the example domains, which belong to nobody. Subdomain, domain and form of the path do not depend on the verdict.
    """
    words = " UNION ALL ".join(f"SELECT explode(kind) AS word, kind, '{verdict}' AS verdict FROM (SELECT split('{names}', ' ') AS kind)"
                               for verdict, kinds in (("block", BLOCKED), ("allow", ALLOWED)) for names in kinds.values())

    def pick(choices: str, what: str) -> str:
        return f"get({choices}, pmod(hash(word, n, '{what}'), size({choices})))"

    def one_of(what: str, *texts: str) -> str:
        return pick(f"array({', '.join(texts)})", what)

    shared = f"split('{' '.join(SHARED)}', ' ')"
    onsets, rhymes = (f"split('{' '.join(parts)}', ' ')" for parts in (ONSETS, RHYMES))
    syllables = [f"get({parts}, pmod(hash(id, {k}), size({parts})))" for k, parts in enumerate((onsets, rhymes) * 3)]
    coined = f"concat({', '.join(syllables[:4])}, IF(id % 2 = 0, concat({', '.join(syllables[4:])}), ''))"
    named = spark.sql(f"""
        SELECT word, n, verdict, {pick('kind', 'mate')} AS mate, {pick(shared, 'shared')} AS other
        FROM (SELECT word, kind, verdict, n FROM ({words}) LATERAL VIEW explode(sequence(1, {NAMES_PER_WORD})) AS n
              UNION ALL
              SELECT word, array(word), 'allow', n FROM (SELECT {coined} AS word, CAST(id AS INT) AS n FROM range({COINED_NAMES})))""")
    name = one_of("name", "word", "concat(word, '-', mate)", "concat(mate, word)", "concat(word, '-', other)", "concat(other, '-', word)",
                  "concat(word, other)", "concat(other, word)", "concat(word, pmod(hash(word, n), 100))")
    prefix = one_of("prefix", "''", "''", "'www.'", "'m.'", "'blog.'", "'shop.'")
    number = "pmod(hash(n, word), 10000)"
    path = one_of("path", "''", "'/'", "'/index.html'", f"concat('/', {one_of('lang', *(repr(x) for x in ('en', 'de', 'fr', 'es', 'it')))}, '/', {number})",
                  f"concat('/article/', {number})", "concat('/', mate, '.html')", f"concat('/', mate, '/', {number})")
    return url_filter.split_urls(named.selectExpr(
        f"concat('https://', {prefix}, {name}, '.example.', {one_of('top', *(repr(x) for x in ('com', 'net', 'org')))}, {path}) AS url", "verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return url_filter.judge(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict")
