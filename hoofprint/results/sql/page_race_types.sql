-- The type of the race on each current page.
-- reading page_headers as race_headers
SELECT * FROM race_types
