-- The placings with each name in lower case and with single plain spaces.
SELECT *, nullif(trim(regexp_replace(lower(name), '[ \t\x{a0}\x{200b}]+', ' ', 'g'), ' '), '') AS folded
FROM ${placings}
