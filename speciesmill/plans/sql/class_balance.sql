-- uses: images
SELECT class_name, count(*) AS images, count(*) / sum(count(*)) OVER () AS share,
  avg(count(*)) OVER () AS mean_images, stddev_samp(count(*)) OVER () AS stddev_images
FROM images
GROUP BY class_name
