-- The words that tokenising drops, and the empty piece.
SELECT string_split(
    ' a an and are as at be but by for from had has he her his in is it not of on or she that the their they this to was were with', ' '
) AS dropped
