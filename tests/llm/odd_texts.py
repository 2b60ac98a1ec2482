"""Made-up texts with odd shapes that every text operator must take."""

ODD = [None, "", " ", "\n\t\r\n", "a", "A a A", "é", "\x00\x01", "word " * 3000, "x" * 20_000, "  two  spaces ",
       "don't We'LL it's", "日本語 テキスト", "é ​   　x", "1234567890" * 30, "tab\tseparated\x0bwords\x0cend",
       "🙂🙃 emoji👩‍💻", "<|endoftext|> </s>", "İstanbul ẞ ǅ", "a" * 99 + " " + "b" * 101, "....!!!??? --- ///", "a b\u0085c"]
