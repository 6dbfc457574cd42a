"""A small table of labelled URLs to start the URL filter with.

Words of unwanted and of harmless sites are put into hosts and paths of the
usual shapes.  Some harmless words contain unwanted ones, so that letters alone
don't condemn a host.  All hosts are made up.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Gambling, adult content, doubtful medicine, fraud, malware, piracy and link farms.
UNWANTED = (
    "casino poker slots jackpot roulette blackjack betting bets lottery gambling bingo "
    "porn xxx sex nude escort hentai camgirls milf erotic fetish "
    "viagra cialis pills pharmacy steroids painkillers "
    "phishing malware spyware keylogger botnet hacked exploit "
    "torrent warez crack keygen piracy cracked "
    "payday loans getrich scam replica counterfeit clickbait spam backlinks popunder adware"
).split()
#: Everyday subjects, trades, places and services.
HARMLESS = (
    "news weather recipes travel school science history music kitchen football cinema garden museum library "
    "village poems astronomy railway forest theatre gazette university hospital bakery chess bicycle "
    "parliament council insurance bank accounting lawyer dentist doctor nursing veterinary physics chemistry "
    "biology geology mathematics philosophy archive journal magazine radio television photo painting sculpture "
    "architecture furniture carpenter plumbing electric solar energy climate ocean river mountain hiking camping "
    "sailing fishing tennis swimming running yoga fitness nutrition coffee wine cheese chocolate restaurant hotel "
    "airport airline taxi motor engine software database network cloud developer python compiler docs wiki forum "
    "blog mail calendar maps translate dictionary grammar language jobs career training charity church parish "
    "family parenting toys books novel comics games puzzle knitting fashion jewelry flowers farm tractor horses dogs "
    "cats birds insects security privacy download video stream store market auction post shipping "
    "essex sussex middlesex sextant specialist socialist analysis alphabets betsy cracker crackling spillway spamalot skills"
).split()
#: Words, endings and paths that say nothing about a site.
BESIDE = "best free my online the new top city world shop club daily old cheap live super home pro web big".split()
ENDS = "com net org info io co.uk de fr es it nl pl eu biz site online".split()
PATHS = ("", "/", "/index.html", "/en/", "/de/start", "/about", "/2021/05/17/", "/item/4711", "/search", "/category/new", "/a/b/c.php", "/fr/page-2")


def url_examples(words: list[str], seed: int = 5) -> list[tuple[str, str]]:
    """``(word, url)``: each word as a host of its own, beside another word, under a subdomain and in a path."""
    draw = random.Random(seed)
    found = []
    for word in words:
        other, another, third = draw.sample(BESIDE, 3)
        hosts = (word, f"www.{word}", f"www.{other}-{word}", f"{word}-{another}", f"{third}{word}", f"{word}{other}", f"{another}.{word}")
        found += [(word, f"https://{host}.{draw.choice(ENDS)}{draw.choice(PATHS)}") for host in hosts]
        found.append((word, f"https://www.{other}{third}.{draw.choice(ENDS)}/{word}/{draw.randrange(1000)}"))
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, bad)`` for all words."""
    rows = [(url, bad) for bad, words in ((1, UNWANTED), (0, HARMLESS)) for _, url in url_examples(words)]
    return spark.createDataFrame(rows, "url string, bad int")
