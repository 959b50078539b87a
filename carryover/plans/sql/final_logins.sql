-- uses: order_by_username, rename_reserved
-- A walk starts at every row that can't equal the login before it.
WITH RECURSIVE wishes AS (
    SELECT *, wanted IN (lag(wanted) OVER w, lag(wanted) OVER w || '*') IS TRUE AS may_repeat
    FROM order_by_username JOIN rename_reserved USING (src_row, username)
    WINDOW w AS (ORDER BY login_order)
), walk AS (
    SELECT src_row, login_order, username, if(wanted = '', '*', wanted) AS login FROM wishes WHERE NOT may_repeat
    UNION ALL
    SELECT w.src_row, w.login_order, w.username, if(w.wanted = walk.login, w.wanted || '*', w.wanted)
    FROM walk JOIN wishes w ON w.login_order = walk.login_order + 1 AND w.may_repeat
)
SELECT * FROM walk
