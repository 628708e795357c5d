"""A small labelled table of sites (all made up) to train the URL filter."""

PLACES = ("https://www.{}.example.com/en/1299/", "http://m.{}.example.net/de/87?page=2",
          "https://blog.{}.example.com/fr/item", "https://{}.example.net/es/4205.html", "http://{}.example.org/en/7")

ORDINARY = """
news weather gardening library python-guide museum recipes travel university cityhall cycling history bookstore
science photography wiki football health kitchen maps theatre the-guide mathematics carpentry orchestra the-river
hiking nature software stories architecture education astronomy parliament other threads engineering hospital
languages music thermal station nation rethink ending handbook edition outdoor southern interest northern leading
artisan printing tidewater heather wheat oneness attention brothers
""".split()

#: Gambling, sham pharmacies, adult content, advertising trackers and spam.
UNWANTED = """
casino-royal casino-slots best-casino casino-win online-casino win-jackpot free-bets sports-bets bets-online
betting-tips poker-cash free-spins cheap-pills cheap-meds pills-online viagra-cheap diet-pills adult-video adult-x
xxx-adult adult-dating sex-cams ads-track ads-server ad-tracker track-ads spam-farm link-farm spam-links
content-farm seo-spam free-money payday-loans replica-watches lottery-win
""".split()
