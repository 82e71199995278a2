"""Operators that prepare a text corpus for training a language model.

Unless its docstring says otherwise, every operator follows these rules:

* It returns each input row once, with the result columns appended. An input column with the same
  name as a result column is overwritten; all other columns pass through, regardless of name.
* Null text is treated as the empty string, and invalid UTF-8 bytes as U+FFFD. Texts are processed
  in full, regardless of length.
* Duplicate rows get the same result, and empty input produces empty output.
* A word is a maximal run of characters other than space, tab, LF, VT, FF and CR.
"""
