-- The national grid position of each geom in a relation named unfilled, by the series in Ordnance Survey's guide.
-- Half a metre, to the millimetre, rounds down.
WITH degrees AS MATERIALIZED (
    SELECT DISTINCT geom, 2 * atan(exp(geom.y / 6378137)) - pi() / 2 AS phi, geom.x / 6378137 AS lam,
           6378137 / sqrt(1 - 0.00669437999014 * sin(phi) ^ 2) AS nu,
           nu * cos(phi) * cos(lam) AS x0, nu * cos(phi) * sin(lam) AS y0, nu * (1 - 0.00669437999014) * sin(phi) AS z0
    FROM unfilled
), shifted AS MATERIALIZED (
    SELECT geom, radians(1 / 3600) AS arcsec, 1 + 20.4894e-6 AS scale,
           -446.448 + scale * x0 + 0.8421 * arcsec * y0 - 0.2470 * arcsec * z0 AS x,
           125.157 - 0.8421 * arcsec * x0 + scale * y0 + 0.1502 * arcsec * z0 AS y,
           -542.060 + 0.2470 * arcsec * x0 - 0.1502 * arcsec * y0 + scale * z0 AS z
    FROM degrees
    WHERE round(degrees(phi), 9) BETWEEN 49 AND 62 AND round(degrees(lam), 9) BETWEEN -10 AND 4
), airy AS MATERIALIZED (
    SELECT geom, 6377563.396e0 AS a, 6356256.909e0 AS b, 1 - (b / a) ^ 2 AS e2, sqrt(x * x + y * y) AS p,
           atan2(z, p * (1 - e2)) AS guess,
           atan2(z + e2 * a * sin(guess) / sqrt(1 - e2 * sin(guess) ^ 2), p) AS better,
           atan2(z + e2 * a * sin(better) / sqrt(1 - e2 * sin(better) ^ 2), p) AS phi,
           atan2(y, x) + radians(2) AS lam
    FROM shifted
), series AS MATERIALIZED (
    SELECT geom, (a - b) / (a + b) AS n, phi - radians(49) AS d, phi + radians(49) AS s, tan(phi) AS t,
           lam * cos(phi) AS l, 0.9996012717 * a / sqrt(1 - e2 * sin(phi) ^ 2) AS nu,
           (1 - e2 * sin(phi) ^ 2) / (1 - e2) - 1 AS eta2,
           0.9996012717 * b * ((1 + n + 1.25 * n ^ 2 + 1.25 * n ^ 3) * d
               - (3 * n + 3 * n ^ 2 + 2.625 * n ^ 3) * sin(d) * cos(s)
               + 1.875 * (n ^ 2 + n ^ 3) * sin(2 * d) * cos(2 * s) - 35 / 24 * n ^ 3 * sin(3 * d) * cos(3 * s)) AS arc
    FROM airy
)
SELECT geom,
       ceil(400000 - 0.501 + nu * (l + l ^ 3 / 6 * (1 + eta2 - t ^ 2)
           + l ^ 5 / 120 * (5 - 18 * t ^ 2 + t ^ 4 + 14 * eta2 - 58 * t ^ 2 * eta2)))::INT AS easting,
       ceil(arc - 100000 - 0.501 + nu * t * (l ^ 2 / 2 + l ^ 4 / 24 * (5 - t ^ 2 + 9 * eta2)
           + l ^ 6 / 720 * (61 - 58 * t ^ 2 + t ^ 4)))::INT AS northing
FROM series
